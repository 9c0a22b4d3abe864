WITH flights AS ${streamed_flights},
marked AS (
    SELECT *, coalesce(due - lag(due) OVER (PARTITION BY origin_airport ORDER BY due) > 120, true) AS opens
    FROM ${scheduled_flights}
    WHERE cancelled OR departure_delay >= 15
)
SELECT origin_airport, min(due_at) AS first_due_at, max(due_at) AS last_due_at, count(*) AS flights,
       count(*) FILTER (cancelled) AS cancelled_flights, max(departure_delay) AS max_departure_delay
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY origin_airport ORDER BY due) AS incident FROM marked)
GROUP BY origin_airport, incident
