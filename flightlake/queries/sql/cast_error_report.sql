WITH kept AS (
    SELECT * EXCLUDE (airline, tail_number, cancellation_reason, origin_airport, destination_airport)
    FROM (SELECT * FROM flights EXCEPT ALL SELECT * EXCLUDE (reject_reason) FROM ${rejected_flights})
),
located AS (
    SELECT latitude, longitude FROM airports
    WHERE trim(iata_code, ' ') <> '' AND trim(latitude, ' ') <> '' AND trim(longitude, ' ') <> ''
),
bad(table_name, column_name, bad_value) AS (
    SELECT 'flights', name, trim(text, ' ')
    FROM (UNPIVOT kept ON COLUMNS(*) INTO NAME name VALUE text)
    WHERE (trim(text, ' ') <> '' OR name = 'day_of_week')
      AND try_cast(regexp_extract(text, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) IS NULL
    UNION ALL
    SELECT 'flights', 'flight_date', year || '-' || month || '-' || day
    FROM ${clean_flights}
    WHERE flight_date IS NULL AND year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
    UNION ALL
    SELECT 'airports', name, trim(text, ' ')
    FROM (UNPIVOT located ON COLUMNS(*) INTO NAME name VALUE text)
    WHERE NOT (regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
               AND coalesce(isfinite(try_cast(text AS DOUBLE)), false))
)
SELECT *, count(*) AS row_count FROM bad GROUP BY ALL
