-- Each flight message as a raw flight, with its partition, offset and time of publishing.
WITH records AS (SELECT * EXCLUDE (msg_value) FROM ${records_from_messages})
SELECT * FROM ${flights_from_records}
