SELECT airline_name, iata_code, operated_flights, on_time_rate_pct, cancellation_rate_pct
FROM ${airline_performance}
ORDER BY on_time_rate_pct DESC NULLS LAST, iata_code
LIMIT 10
