SELECT * FROM (
    SELECT *, CASE
        WHEN coalesce(trim(airline, ' '), '') = '' THEN 'missing_airline'
        WHEN coalesce(trim(origin_airport, ' '), '') = '' THEN 'missing_origin'
        WHEN coalesce(trim(destination_airport, ' '), '') = '' THEN 'missing_destination'
        WHEN NOT coalesce(trim(year, ' ') <> '' AND trim(month, ' ') <> '' AND trim(day, ' ') <> '', false)
            THEN 'missing_date'
        WHEN NOT regexp_full_match(upper(trim(origin_airport, ' ')), '[A-Z]{3}') THEN 'bad_origin'
        WHEN NOT regexp_full_match(upper(trim(destination_airport, ' ')), '[A-Z]{3}') THEN 'bad_destination'
    END AS reject_reason
    FROM flights
)
WHERE reject_reason IS NOT NULL
