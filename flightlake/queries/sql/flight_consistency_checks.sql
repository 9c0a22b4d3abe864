SELECT airline, rule_name, count(holds) AS checked_rows, count(*) FILTER (NOT holds) AS failed_rows
FROM (
    SELECT airline,
           day_of_week = isodow(flight_date) AS weekday,
           elapsed_time = taxi_out::BIGINT + air_time + taxi_in AS elapsed,
           arrival_delay = departure_delay::BIGINT + elapsed_time - scheduled_time AS arrival,
           arrival_delay = air_system_delay::BIGINT + security_delay + airline_delay + late_aircraft_delay
               + weather_delay AS causes,
           (cancellation_reason IS NOT NULL) = cancelled AS reason
    FROM ${clean_flights}
) UNPIVOT INCLUDE NULLS (holds FOR rule_name IN (weekday, elapsed, arrival, causes, reason))
GROUP BY ALL
