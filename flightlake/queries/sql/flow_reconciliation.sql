WITH filled AS (SELECT coalesce(COLUMNS(*), '') FROM flights),
sides AS (
    SELECT true AS batch, airline, cancelled::INTEGER AS flag, arrival_delay::DOUBLE AS delay FROM ${clean_flights}
    UNION ALL
    SELECT false, trim(airline, ' '), cancelled, arrival_delay
    FROM (WITH flights AS (FROM filled) SELECT DISTINCT * FROM ${bronze_flights})
    WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
)
SELECT airline,
       count(*) FILTER (batch) AS batch_flights, count(*) FILTER (NOT batch) AS stream_flights,
       count(*) FILTER (batch AND flag = 1) AS batch_cancelled,
       count(*) FILTER (NOT batch AND flag = 1) AS stream_cancelled,
       round(100 * sum(delay) FILTER (batch AND flag = 0) / count(delay) FILTER (batch AND flag = 0)) / 100
           AS batch_arrival_delay_min,
       round(100 * sum(delay) FILTER (NOT batch AND flag = 0) / count(delay) FILTER (NOT batch AND flag = 0)) / 100
           AS stream_arrival_delay_min
FROM sides
GROUP BY airline
