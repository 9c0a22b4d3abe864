WITH records AS ${records_by_position} SELECT * FROM ${flights_from_records}
