WITH RECURSIVE hub AS (
    SELECT origin_airport AS code FROM ${clean_flights} GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
),
timetable AS (
    SELECT flight_date, origin_airport, destination_airport,
           date_diff('minute', flight_date::TIMESTAMP, due_at) + departure_delay AS leaves,
           leaves + elapsed_time AS arrives
    FROM ${scheduled_flights}
    WHERE NOT cancelled AND diverted IS NOT true AND departure_delay IS NOT NULL AND elapsed_time > 0
),
journeys(flight_date, airport, arrives, legs) AS (
    SELECT flight_date, destination_airport, arrives, 1 FROM timetable WHERE origin_airport IN (FROM hub)
    UNION
    SELECT t.flight_date, t.destination_airport, t.arrives, legs + 1
    FROM journeys j JOIN timetable t
        ON t.flight_date = j.flight_date AND t.origin_airport = j.airport AND t.leaves >= j.arrives + 45
)
SELECT flight_date, airport, min(arrives) AS earliest_arrival_min, min(legs) AS fewest_legs
FROM journeys
WHERE airport NOT IN (FROM hub)
GROUP BY ALL
