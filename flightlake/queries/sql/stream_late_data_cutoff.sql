WITH flights AS ${streamed_flights}
SELECT flight_date, count(*) FILTER (NOT late) AS accepted_reports, count(*) FILTER (late) AS late_reports,
       count(*) FILTER (NOT late AND cancelled) AS cancelled_flights,
       avg(arrival_delay) FILTER (NOT late AND NOT cancelled) AS avg_arrival_delay_min
FROM (
    SELECT *, max(due) OVER (PARTITION BY msg_partition ORDER BY msg_offset) - due > 24 * 60 AS late
    FROM ${scheduled_flights}
)
GROUP BY flight_date
