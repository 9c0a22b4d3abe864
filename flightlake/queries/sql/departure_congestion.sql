SELECT origin_airport, nearby_departures, count(*) AS flights,
       round(100 * sum(taxi_out) FILTER (NOT cancelled) / count(taxi_out) FILTER (NOT cancelled)) / 100
           AS avg_taxi_out_min,
       round(100 * sum(departure_delay) FILTER (NOT cancelled) / count(departure_delay) FILTER (NOT cancelled)) / 100
           AS avg_departure_delay_min
FROM (
    SELECT *, count(*) OVER (PARTITION BY origin_airport ORDER BY due RANGE BETWEEN 30 PRECEDING AND 30 FOLLOWING) - 1
                  AS nearby_departures
    FROM ${scheduled_flights}
)
GROUP BY 1, 2
