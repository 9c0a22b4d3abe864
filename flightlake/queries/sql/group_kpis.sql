-- The KPIs of a table named grouped, per value of its struct column k.
-- Rounding hundredths, rather than to two places, keeps halves exact.
SELECT
    k,
    count(*) AS total_flights,
    count(*) FILTER (cancelled) AS cancelled_flights,
    round(10000 * count(*) FILTER (cancelled) / count(*)) / 100 AS cancellation_rate_pct,
    count(*) FILTER (NOT cancelled) AS operated_flights,
    round(100 * sum(arrival_delay) FILTER (NOT cancelled) / count(arrival_delay) FILTER (NOT cancelled)) / 100
        AS avg_arrival_delay_min,
    round(100 * sum(departure_delay) FILTER (NOT cancelled) / count(departure_delay) FILTER (NOT cancelled)) / 100
        AS avg_departure_delay_min,
    round(10000 * count(*) FILTER (NOT cancelled AND coalesce(arrival_delay, 0) <= 0)
          / nullif(count(*) FILTER (NOT cancelled), 0)) / 100 AS on_time_rate_pct
FROM grouped
GROUP BY k
