WITH grouped AS (
    SELECT unnest([{'grain': 'city', 'state': state, 'city': city}, {'grain': 'state', 'state': state, 'city': NULL},
                   {'grain': 'all', 'state': NULL, 'city': NULL}]) AS k, f.*
    FROM ${clean_flights} f LEFT JOIN ${clean_airports} ON iata_code = origin_airport
)
SELECT unnest(g.k), airport_count, total_flights AS total_departures, avg_departure_delay_min,
       avg_arrival_delay_min, cancelled_flights, cancellation_rate_pct
FROM ${group_kpis} g
JOIN (SELECT k, count(DISTINCT origin_airport) AS airport_count FROM grouped GROUP BY k) c
    ON c.k IS NOT DISTINCT FROM g.k
UNION ALL SELECT 'all', NULL, NULL, 0, 0, NULL, NULL, 0, NULL WHERE NOT EXISTS (FROM grouped)
