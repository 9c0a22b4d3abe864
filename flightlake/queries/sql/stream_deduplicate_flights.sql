WITH flights AS ${streamed_flights}
SELECT DISTINCT * EXCLUDE (msg_partition, msg_offset, published_at) FROM ${clean_flights}
