WITH grouped AS (SELECT {'code': destination_airport} AS k, * FROM ${clean_flights}),
extra AS (
    SELECT k, count(*) FILTER (diverted) AS diverted_flights,
           round(100 * sum(taxi_in) FILTER (NOT cancelled) / count(taxi_in) FILTER (NOT cancelled)) / 100
               AS avg_taxi_in_min
    FROM grouped GROUP BY k
)
SELECT k.code AS iata_code, airport AS airport_name, total_flights AS total_arrivals, cancelled_flights,
       diverted_flights, avg_arrival_delay_min, avg_taxi_in_min, on_time_rate_pct
FROM ${group_kpis} JOIN extra USING (k) LEFT JOIN ${clean_airports} a ON a.iata_code = k.code
