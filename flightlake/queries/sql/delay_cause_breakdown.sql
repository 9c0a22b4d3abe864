SELECT *, round(10000 * delay_minutes / nullif(sum(delay_minutes) OVER (PARTITION BY airline), 0)) / 100 AS share_pct
FROM (
    SELECT airline, name[:-7] AS cause, count(*) FILTER (minutes > 0) AS flights_affected,
           coalesce(sum(minutes) FILTER (minutes > 0), 0)::BIGINT AS delay_minutes
    FROM ${clean_flights} UNPIVOT INCLUDE NULLS (
        minutes FOR name IN (air_system_delay, security_delay, airline_delay, late_aircraft_delay, weather_delay))
    WHERE NOT cancelled
    GROUP BY 1, 2
)
