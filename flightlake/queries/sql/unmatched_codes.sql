WITH cleaned AS ${clean_flights}, known AS (SELECT iata_code FROM ${clean_airports}),
uses(code_role, code, flight_date) AS (
    SELECT 'airline', airline, flight_date FROM cleaned WHERE airline NOT IN (SELECT iata_code FROM ${clean_airlines})
    UNION ALL SELECT 'origin', origin_airport, flight_date FROM cleaned WHERE origin_airport NOT IN (FROM known)
    UNION ALL SELECT 'destination', destination_airport, flight_date FROM cleaned
        WHERE destination_airport NOT IN (FROM known)
)
SELECT code_role, code, count(*) AS flights, min(flight_date) AS first_date, max(flight_date) AS last_date
FROM uses
GROUP BY ALL
