WITH flights AS ${streamed_flights},
versions AS (
    SELECT * FROM ${clean_flights}
    WHERE flight_date IS NOT NULL AND flight_number IS NOT NULL
)
SELECT flight_date, airline, flight_number, origin_airport, published_at AS revised_at,
       departure_delay, arrival_delay, cancelled,
       lag(departure_delay) OVER history AS previous_departure_delay,
       lag(arrival_delay) OVER history AS previous_arrival_delay,
       lag(cancelled) OVER history AS previous_cancelled
FROM versions
WINDOW history AS (
    PARTITION BY flight_date, airline, flight_number, origin_airport
    ORDER BY published_at, msg_partition, msg_offset
)
QUALIFY row_number() OVER history > 1 AND (
    departure_delay IS DISTINCT FROM previous_departure_delay
    OR arrival_delay IS DISTINCT FROM previous_arrival_delay
    OR cancelled IS DISTINCT FROM previous_cancelled
)
