WITH grouped AS (SELECT struct_pack(origin_airport, destination_airport) AS k, * FROM ${clean_flights}),
places AS ${clean_airports}
SELECT unnest(k), o.city AS origin_city, d.city AS destination_city, airline_count, g.* EXCLUDE (k)
FROM ${group_kpis} g
JOIN (SELECT k, count(DISTINCT airline) AS airline_count FROM grouped GROUP BY k) USING (k)
LEFT JOIN places o ON o.iata_code = k.origin_airport
LEFT JOIN places d ON d.iata_code = k.destination_airport
