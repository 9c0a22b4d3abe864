-- Every raw flight with its types, and whether cleaning keeps it. Further columns pass through.
SELECT *, CASE WHEN year BETWEEN 1 AND 9999 THEN try(make_date(year, month, day)) END AS flight_date
FROM (
    SELECT * REPLACE (
        try_cast(regexp_extract(year, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS year,
        try_cast(regexp_extract(month, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS month,
        try_cast(regexp_extract(day, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS day,
        try_cast(regexp_extract(day_of_week, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS day_of_week,
        nullif(trim(airline, ' '), '') AS airline,
        try_cast(regexp_extract(flight_number, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS flight_number,
        nullif(trim(tail_number, ' '), '') AS tail_number,
        upper(trim(origin_airport, ' ')) AS origin_airport,
        upper(trim(destination_airport, ' ')) AS destination_airport,
        try_cast(regexp_extract(scheduled_departure, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS scheduled_departure,
        try_cast(regexp_extract(departure_time, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS departure_time,
        try_cast(regexp_extract(departure_delay, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS departure_delay,
        try_cast(regexp_extract(taxi_out, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS taxi_out,
        try_cast(regexp_extract(wheels_off, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS wheels_off,
        try_cast(regexp_extract(scheduled_time, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS scheduled_time,
        try_cast(regexp_extract(elapsed_time, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS elapsed_time,
        try_cast(regexp_extract(air_time, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS air_time,
        try_cast(regexp_extract(distance, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS distance,
        try_cast(regexp_extract(wheels_on, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS wheels_on,
        try_cast(regexp_extract(taxi_in, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS taxi_in,
        try_cast(regexp_extract(scheduled_arrival, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS scheduled_arrival,
        try_cast(regexp_extract(arrival_time, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS arrival_time,
        try_cast(regexp_extract(arrival_delay, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS arrival_delay,
        try_cast(regexp_extract(diverted, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) = 1 AS diverted,
        try_cast(regexp_extract(cancelled, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) = 1 AS cancelled,
        nullif(trim(cancellation_reason, ' '), '') AS cancellation_reason,
        try_cast(regexp_extract(air_system_delay, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS air_system_delay,
        try_cast(regexp_extract(security_delay, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS security_delay,
        try_cast(regexp_extract(airline_delay, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS airline_delay,
        try_cast(regexp_extract(late_aircraft_delay, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS late_aircraft_delay,
        try_cast(regexp_extract(weather_delay, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS weather_delay
    )
    FROM (
        SELECT *,
            coalesce(
                trim(airline, ' ') <> '' AND trim(year, ' ') <> '' AND trim(month, ' ') <> '' AND trim(day, ' ') <> ''
                AND regexp_full_match(upper(trim(origin_airport, ' ')), '[A-Z]{3}')
                AND regexp_full_match(upper(trim(destination_airport, ' ')), '[A-Z]{3}'), false) AS kept,
            NOT regexp_full_match(origin_airport, '[A-Z]{3}')
                OR NOT regexp_full_match(destination_airport, '[A-Z]{3}') AS invalid_code
        FROM flights
    )
)
