WITH flights AS ${flights_from_records},
airports AS (
    SELECT * EXCLUDE (latitude, longitude),
           nullif(nullif(try_cast(regexp_extract(
               COLUMNS('itude$'), '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1
           ) AS DOUBLE), 'inf'), '-inf')
    FROM ${airports_from_records}
)
SELECT DISTINCT f.*, a.airline AS airline_name, o.airport AS origin_airport_name, o.city AS origin_city,
       o.state AS origin_state, o.country AS origin_country, o.latitude AS origin_latitude,
       o.longitude AS origin_longitude
FROM ${bronze_flights} f
LEFT JOIN ${airlines_from_records} a ON a.iata_code = f.airline
LEFT JOIN airports o ON o.iata_code = f.origin_airport
WHERE f.airline IS NOT NULL AND origin_airport IS NOT NULL AND destination_airport IS NOT NULL
  AND year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
