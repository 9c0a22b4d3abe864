-- Raw flights from a table named records, whose map r is keyed by the upper-case column names.
SELECT
    r['YEAR'] AS year, r['MONTH'] AS month, r['DAY'] AS day, r['DAY_OF_WEEK'] AS day_of_week,
    r['AIRLINE'] AS airline, r['FLIGHT_NUMBER'] AS flight_number, r['TAIL_NUMBER'] AS tail_number,
    r['ORIGIN_AIRPORT'] AS origin_airport, r['DESTINATION_AIRPORT'] AS destination_airport,
    r['SCHEDULED_DEPARTURE'] AS scheduled_departure, r['DEPARTURE_TIME'] AS departure_time,
    r['DEPARTURE_DELAY'] AS departure_delay, r['TAXI_OUT'] AS taxi_out, r['WHEELS_OFF'] AS wheels_off,
    r['SCHEDULED_TIME'] AS scheduled_time, r['ELAPSED_TIME'] AS elapsed_time, r['AIR_TIME'] AS air_time,
    r['DISTANCE'] AS distance, r['WHEELS_ON'] AS wheels_on, r['TAXI_IN'] AS taxi_in,
    r['SCHEDULED_ARRIVAL'] AS scheduled_arrival, r['ARRIVAL_TIME'] AS arrival_time,
    r['ARRIVAL_DELAY'] AS arrival_delay, r['DIVERTED'] AS diverted, r['CANCELLED'] AS cancelled,
    r['CANCELLATION_REASON'] AS cancellation_reason, r['AIR_SYSTEM_DELAY'] AS air_system_delay,
    r['SECURITY_DELAY'] AS security_delay, r['AIRLINE_DELAY'] AS airline_delay,
    r['LATE_AIRCRAFT_DELAY'] AS late_aircraft_delay, r['WEATHER_DELAY'] AS weather_delay,
    * EXCLUDE (dataset, r)
FROM records
WHERE dataset = 'flights'
