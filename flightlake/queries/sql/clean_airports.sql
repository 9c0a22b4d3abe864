SELECT DISTINCT ON (iata_code) *
FROM (
    SELECT
        upper(trim(iata_code, ' ')) AS iata_code, trim(airport, ' ') AS airport, trim(city, ' ') AS city,
        upper(trim(state, ' ')) AS state, upper(trim(country, ' ')) AS country,
        CASE WHEN regexp_full_match(COLUMNS('itude$'), ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
              AND isfinite(try_cast(COLUMNS('itude$') AS DOUBLE))
             THEN try_cast(COLUMNS('itude$') AS DOUBLE) END
    FROM airports
    WHERE trim(iata_code, ' ') <> '' AND trim(latitude, ' ') <> '' AND trim(longitude, ' ') <> ''
)
ORDER BY iata_code, airport, city, state, country, latitude, longitude
