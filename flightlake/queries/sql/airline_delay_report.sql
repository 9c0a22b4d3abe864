SELECT airline_name, avg_arrival_delay_min, on_time_rate_pct, cancellation_rate_pct
FROM ${airline_performance}
ORDER BY avg_arrival_delay_min DESC NULLS FIRST, iata_code
LIMIT 10
