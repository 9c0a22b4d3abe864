WITH cleaned AS ${clean_flights}
SELECT 'flights with NULL flight_date' AS check_name, count(*) - count(flight_date) AS count FROM cleaned
UNION ALL
SELECT 'flights with non-IATA origin_airport', count(*) FILTER (origin_airport NOT LIKE '___') FROM cleaned
