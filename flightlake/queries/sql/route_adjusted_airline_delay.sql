WITH flown AS (
    SELECT airline, (origin_airport, destination_airport, year, month) AS market, arrival_delay
    FROM ${clean_flights}
    WHERE NOT cancelled AND flight_date IS NOT NULL AND arrival_delay IS NOT NULL
),
benchmarks AS (
    SELECT own.airline, market, avg(rival.arrival_delay) AS benchmark
    FROM (SELECT DISTINCT airline, market FROM flown) own JOIN flown rival USING (market)
    WHERE rival.airline <> own.airline
    GROUP BY ALL
)
SELECT airline, count(*) AS flights, count(benchmark) AS compared_flights,
       avg(arrival_delay) FILTER (benchmark IS NOT NULL) AS own_delay_min, avg(benchmark) AS rival_delay_min
FROM flown LEFT JOIN benchmarks USING (airline, market)
GROUP BY airline
