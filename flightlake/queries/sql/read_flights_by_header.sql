WITH records AS ${records_by_header} SELECT * FROM ${flights_from_records}
