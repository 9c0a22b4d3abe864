SELECT airport_name, city, state, avg_departure_delay_min, total_departures
FROM ${airport_delay_summary}
ORDER BY avg_departure_delay_min DESC NULLS FIRST, iata_code
LIMIT 20
