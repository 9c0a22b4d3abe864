WITH reports AS (
    SELECT * FROM ${clean_flights}
    UNION ALL BY NAME
    SELECT * FROM (WITH flights AS ${streamed_flights} SELECT * FROM ${clean_flights})
)
SELECT flight_date, airline, flight_number, origin_airport, destination_airport, departure_delay, arrival_delay,
       cancelled,
       CASE WHEN msg_offset IS NULL THEN 'kept'
            WHEN bool_or(msg_offset IS NULL) OVER flight THEN 'updated' ELSE 'inserted' END AS last_change
FROM reports
WHERE flight_date IS NOT NULL AND flight_number IS NOT NULL
WINDOW flight AS (PARTITION BY flight_date, airline, flight_number, origin_airport)
QUALIFY row_number() OVER (flight ORDER BY published_at DESC, msg_partition DESC, msg_offset DESC,
                           arrival_delay DESC, departure_delay DESC, cancelled DESC, destination_airport DESC) = 1
