SELECT year, month, count(*) AS total_flights, count(*) FILTER (cancelled) AS cancelled_flights,
       coalesce(sum(arrival_delay), 0)::BIGINT AS arrival_delay_sum
FROM (
    SELECT * FROM ${clean_flights} WHERE year IS DISTINCT FROM 2015 OR month IS DISTINCT FROM 3
    UNION ALL
    SELECT * FROM (WITH flights AS ${load_raw_layer} SELECT * FROM ${clean_flights}) WHERE year = 2015 AND month = 3
)
GROUP BY year, month
