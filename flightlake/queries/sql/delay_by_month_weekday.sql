WITH grouped AS (SELECT {'month': month, 'day_of_week': day_of_week} AS k, * FROM ${clean_flights})
SELECT k.month, k.day_of_week,
       CASE WHEN k.day_of_week BETWEEN 1 AND 7 THEN dayname(DATE '2023-12-31' + k.day_of_week) END AS day_name,
       total_flights, avg_arrival_delay_min, avg_departure_delay_min, cancellation_rate_pct
FROM ${group_kpis}
ORDER BY 1, 2
