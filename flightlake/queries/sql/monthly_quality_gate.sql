SELECT *, coalesce(rejection_rate_pct < 1 AND flight_date_completeness_pct > 99.9
                   AND departure_delay_completeness_pct > 99, false) AS published
FROM (
    SELECT year, month, count(*) AS raw_rows, count(*) FILTER (kept) AS cleaned_rows,
           round(10000 * count(*) FILTER (invalid_code) / count(*)) / 100 AS rejection_rate_pct,
           round(10000 * count(flight_date) FILTER (kept) / nullif(count(*) FILTER (kept), 0)) / 100
               AS flight_date_completeness_pct,
           round(10000 * count(departure_delay) FILTER (kept AND NOT cancelled)
                 / nullif(count(*) FILTER (kept AND NOT cancelled), 0)) / 100 AS departure_delay_completeness_pct
    FROM ${typed_flights}
    GROUP BY year, month
)
