WITH suggestions AS ${recover_numeric_airport_codes},
repaired AS (
    SELECT r.* EXCLUDE (reject_reason) REPLACE (
        coalesce(o.iata_code, origin_airport) AS origin_airport,
        coalesce(d.iata_code, destination_airport) AS destination_airport
    )
    FROM ${rejected_flights} r
    LEFT JOIN suggestions o ON o.numeric_code = trim(origin_airport, ' ')
    LEFT JOIN suggestions d ON d.numeric_code = trim(destination_airport, ' ')
),
enlarged AS (SELECT * FROM flights UNION ALL SELECT * FROM repaired),
readmitted AS (WITH flights AS (FROM repaired) FROM ${clean_flights})
SELECT *, (SELECT count(*) FROM readmitted WHERE origin_airport = iata_code) AS readmitted_departures
FROM (WITH flights AS (FROM enlarged) FROM ${airport_delay_summary})
