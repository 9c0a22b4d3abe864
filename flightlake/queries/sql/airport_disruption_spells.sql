WITH bad AS (
    SELECT origin_airport, flight_date, count(*) AS n, count(*) FILTER (cancelled) AS cancelled,
           count(*) FILTER (cancelled OR departure_delay >= 15) AS disrupted
    FROM ${clean_flights}
    WHERE flight_date IS NOT NULL
    GROUP BY origin_airport, flight_date
    HAVING n >= 3 AND 2 * disrupted >= n
),
starts AS (
    SELECT origin_airport, flight_date AS start_date FROM bad b
    WHERE NOT EXISTS (FROM bad WHERE origin_airport = b.origin_airport AND flight_date = b.flight_date - 1)
)
SELECT bad.origin_airport, start_date, max(flight_date) AS end_date, count(*)::INTEGER AS spell_days,
       sum(n)::BIGINT AS flights, sum(disrupted)::BIGINT AS disrupted_flights,
       sum(cancelled)::BIGINT AS cancelled_flights
FROM bad ASOF JOIN starts ON bad.origin_airport = starts.origin_airport AND flight_date >= start_date
GROUP BY 1, 2
