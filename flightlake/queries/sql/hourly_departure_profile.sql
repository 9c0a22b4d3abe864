SELECT origin_airport,
       CASE WHEN scheduled_departure BETWEEN 0 AND 2400 AND scheduled_departure % 100 < 60
            THEN scheduled_departure // 100 % 24 END AS departure_hour,
       count(*) AS flights,
       count(*) FILTER (departure_delay <= 0) AS on_time,
       count(*) FILTER (departure_delay BETWEEN 1 AND 14) AS late_1_14,
       count(*) FILTER (departure_delay BETWEEN 15 AND 59) AS late_15_59,
       count(*) FILTER (departure_delay >= 60) AS late_60_plus,
       round(100 * sum(departure_delay) / count(*)) / 100 AS avg_departure_delay_min
FROM ${clean_flights}
WHERE NOT cancelled AND departure_delay IS NOT NULL
GROUP BY 1, 2
