WITH grouped AS (SELECT {'code': origin_airport} AS k, * FROM ${clean_flights})
SELECT k.code AS iata_code, airport AS airport_name, city, state, total_flights AS total_departures,
       avg_departure_delay_min, avg_arrival_delay_min, cancelled_flights, cancellation_rate_pct
FROM ${group_kpis} LEFT JOIN ${clean_airports} a ON a.iata_code = k.code
ORDER BY avg_departure_delay_min DESC NULLS LAST, 1
