WITH scheduled AS ${scheduled_flights},
pairs AS (
    SELECT o.origin_airport AS airport, o.airline,
           i.cancelled OR o.cancelled OR i.diverted
               OR o.due - i.due - i.scheduled_time + coalesce(o.departure_delay, 0) - coalesce(i.arrival_delay, 0) < 30
               AS missed
    FROM scheduled i JOIN scheduled o
        ON o.airline = i.airline AND o.origin_airport = i.destination_airport
       AND o.due - i.due - i.scheduled_time BETWEEN 45 AND 180
    WHERE i.scheduled_time > 0
)
SELECT airport, airline, count(*) AS connections, count(*) FILTER (missed) AS missed_connections,
       100 * count(*) FILTER (missed) / count(*) AS missed_pct
FROM pairs
GROUP BY ALL
