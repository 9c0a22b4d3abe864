WITH records AS ${records_from_messages} SELECT * FROM ${silver_from_records}
