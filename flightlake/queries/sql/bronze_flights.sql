-- The table flights with bronze types.
WITH parsed AS (
    SELECT
        try_cast(regexp_extract(COLUMNS('^(year|month|day|day_of_week|diverted|cancelled)$'),
                                '^ *([+-]?[0-9]+) *$', 1) AS INTEGER),
        try_cast(regexp_extract(COLUMNS('_delay$|^taxi_|^(scheduled|elapsed|air)_time$|^distance$'),
                                '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1) AS DOUBLE),
        airline, flight_number, tail_number, origin_airport, destination_airport, scheduled_departure,
        departure_time, wheels_off, wheels_on, scheduled_arrival, arrival_time, cancellation_reason
    FROM flights
),
finite AS (
    SELECT * EXCLUDE (departure_delay, taxi_out, scheduled_time, elapsed_time, air_time, distance, taxi_in,
                      arrival_delay, air_system_delay, security_delay, airline_delay, late_aircraft_delay,
                      weather_delay),
           nullif(nullif(COLUMNS('_delay$|^taxi_|^(scheduled|elapsed|air)_time$|^distance$'), 'inf'), '-inf')
    FROM parsed
)
SELECT
    year, month, day, day_of_week, airline, flight_number, tail_number, origin_airport,
    destination_airport, scheduled_departure, departure_time, departure_delay, taxi_out, wheels_off,
    scheduled_time, elapsed_time, air_time, distance, wheels_on, taxi_in, scheduled_arrival,
    arrival_time, arrival_delay, diverted, cancelled, cancellation_reason, air_system_delay,
    security_delay, airline_delay, late_aircraft_delay, weather_delay
FROM finite
