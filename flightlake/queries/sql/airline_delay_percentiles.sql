SELECT airline, n AS flights, delays[(50 * n + 99) // 100] AS p50_min, delays[(90 * n + 99) // 100] AS p90_min,
       delays[(99 * n + 99) // 100] AS p99_min, delays[n] AS max_min
FROM (
    SELECT airline, count(*) AS n, list(arrival_delay ORDER BY arrival_delay) AS delays
    FROM ${clean_flights}
    WHERE NOT cancelled AND arrival_delay IS NOT NULL
    GROUP BY airline
)
