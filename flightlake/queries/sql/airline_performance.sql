WITH grouped AS (SELECT {'code': airline} AS k, * FROM ${clean_flights})
SELECT k.code AS iata_code, a.airline AS airline_name, g.* EXCLUDE (k)
FROM ${group_kpis} g LEFT JOIN ${clean_airlines} a ON a.iata_code = k.code
ORDER BY avg_arrival_delay_min DESC NULLS LAST, 1
