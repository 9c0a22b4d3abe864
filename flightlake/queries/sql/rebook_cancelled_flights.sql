WITH scheduled AS ${scheduled_flights},
departures AS (
    SELECT origin_airport, destination_airport, airline, flight_number, due + departure_delay AS leaves
    FROM scheduled
    WHERE NOT cancelled AND diverted IS NOT TRUE AND departure_delay IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY origin_airport, destination_airport, leaves ORDER BY airline, flight_number NULLS LAST
    ) = 1
)
SELECT c.flight_date, c.scheduled_departure, c.airline, c.flight_number, c.origin_airport, c.destination_airport,
       d.airline AS next_airline, d.flight_number AS next_flight_number, d.leaves - c.due AS wait_min
FROM (SELECT * FROM scheduled WHERE cancelled) c
ASOF LEFT JOIN departures d
    ON d.origin_airport = c.origin_airport AND d.destination_airport = c.destination_airport AND c.due <= d.leaves
