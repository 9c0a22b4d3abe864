WITH legs AS (
    SELECT tail_number, due, origin_airport, destination_airport, max(scheduled_time) AS scheduled_time,
           max(departure_delay) AS departure_delay, max(arrival_delay) AS arrival_delay
    FROM ${scheduled_flights}
    WHERE NOT cancelled AND tail_number IS NOT NULL AND scheduled_time IS NOT NULL
      AND departure_delay IS NOT NULL AND arrival_delay IS NOT NULL
    GROUP BY ALL
),
pairs AS (
    SELECT *, due - lag(due + scheduled_time) OVER w AS ground, lag(destination_airport) OVER w AS came_to,
           lag(arrival_delay) OVER w >= 15 AS came_late
    FROM legs
    WINDOW w AS (PARTITION BY tail_number ORDER BY due, origin_airport, destination_airport)
)
SELECT origin_airport AS airport, count(*) AS turnarounds, avg(ground) AS avg_ground_min,
       count(*) FILTER (came_late) AS late_inbound, count(*) FILTER (came_late AND departure_delay >= 15) AS passed_on
FROM pairs
WHERE came_to = origin_airport AND ground BETWEEN 0 AND 360
GROUP BY 1
