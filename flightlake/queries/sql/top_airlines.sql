SELECT airline_name, iata_code, total_flights, avg_arrival_delay_min, on_time_rate_pct, cancellation_rate_pct
FROM ${airline_performance}
ORDER BY avg_arrival_delay_min DESC NULLS LAST, iata_code
LIMIT 10
