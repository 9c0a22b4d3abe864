WITH flights AS ${streamed_flights}
SELECT origin_airport, date_trunc('hour', due_at) - to_hours(back) AS window_start, count(*) AS flights,
       count(*) FILTER (cancelled) AS cancelled_flights,
       count(*) FILTER (NOT cancelled AND departure_delay >= 15) AS late_departures,
       avg(departure_delay) FILTER (NOT cancelled) AS avg_departure_delay_min
FROM ${scheduled_flights}, range(3) hours(back)
GROUP BY 1, 2
