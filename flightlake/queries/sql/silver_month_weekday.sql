WITH grouped AS (SELECT struct_pack(month, day_of_week) AS k, * FROM ${flagged_silver})
SELECT unnest(k), total_flights, avg_arrival_delay_min, avg_departure_delay_min, cancellation_rate_pct
FROM ${group_kpis}
