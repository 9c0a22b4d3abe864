SELECT airline,
       (row_number() OVER (PARTITION BY airline ORDER BY mean DESC, origin_airport, destination_airport))::INTEGER
           AS route_rank,
       origin_airport, destination_airport, n AS flights, mean AS avg_arrival_delay_min
FROM (
    SELECT airline, origin_airport, destination_airport, count(*) AS n,
           round(100 * sum(arrival_delay) / count(*)) / 100 AS mean
    FROM ${clean_flights}
    WHERE NOT cancelled AND arrival_delay IS NOT NULL
    GROUP BY ALL
)
WHERE n >= 10
QUALIFY route_rank <= 5
