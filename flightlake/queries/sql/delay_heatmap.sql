SELECT month, day_name, avg_arrival_delay_min, cancellation_rate_pct
FROM ${delay_by_month_weekday}
ORDER BY month, day_of_week
