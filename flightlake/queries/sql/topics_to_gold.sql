WITH records AS ${records_from_messages}
SELECT stage || '_' || dataset AS table_name, row_count, flight_total FROM ${silver_and_gold_sizes}
