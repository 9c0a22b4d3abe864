WITH records AS ${records_from_messages}, flights AS ${flights_from_records}
SELECT * FROM ${bronze_flights}
