SELECT origin_airport, month, n AS flights, delays[(50 * n + 99) // 100] AS p50_min,
       delays[(90 * n + 99) // 100] AS p90_min, delays[(99 * n + 99) // 100] AS p99_min
FROM (
    SELECT origin_airport, month, count(*) AS n, list(departure_delay ORDER BY departure_delay) AS delays
    FROM ${clean_flights}
    WHERE NOT cancelled AND departure_delay IS NOT NULL
    GROUP BY origin_airport, month
)
