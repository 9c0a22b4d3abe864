WITH delivered AS (WITH flights AS ${load_raw_layer} FROM ${clean_flights}),
reloaded AS (
    SELECT * FROM ${clean_flights} WHERE (year = 2015 AND month = 3) IS NOT true
    UNION ALL SELECT * FROM delivered WHERE year = 2015 AND month = 3
),
earlier AS (WITH grouped AS (SELECT airline AS k, * FROM ${clean_flights}) FROM ${group_kpis}),
later AS (WITH grouped AS (SELECT airline AS k, * FROM reloaded) FROM ${group_kpis})
SELECT k AS airline,
       coalesce(e.total_flights, 0) AS total_flights_before,
       coalesce(l.total_flights, 0) AS total_flights_after,
       e.avg_arrival_delay_min AS avg_arrival_delay_min_before,
       l.avg_arrival_delay_min AS avg_arrival_delay_min_after,
       e.cancellation_rate_pct AS cancellation_rate_pct_before,
       l.cancellation_rate_pct AS cancellation_rate_pct_after
FROM earlier e FULL JOIN later l USING (k)
