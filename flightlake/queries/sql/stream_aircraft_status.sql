WITH flights AS ${streamed_flights}
SELECT tail_number, count(*) OVER (PARTITION BY tail_number) AS reports, due_at AS last_due_at, airline,
       destination_airport AS last_airport, arrival_delay
FROM ${scheduled_flights}
WHERE NOT cancelled AND tail_number IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tail_number ORDER BY due DESC, published_at DESC, msg_partition DESC, msg_offset DESC) = 1
