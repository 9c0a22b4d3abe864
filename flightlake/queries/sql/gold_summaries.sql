-- The size, the flights and the worst mean arrival delay of each gold table.
SELECT 'airline_performance' AS table_name, count(*) AS row_count,
       coalesce(sum(total_flights), 0)::BIGINT AS flight_total, max(avg_arrival_delay_min) AS worst_arrival_delay_min
FROM ${airline_performance}
UNION ALL
SELECT 'airport_delay_summary', count(*), coalesce(sum(total_departures), 0)::BIGINT, max(avg_arrival_delay_min)
FROM ${airport_delay_summary}
UNION ALL
SELECT 'delay_by_month_weekday', count(*), coalesce(sum(total_flights), 0)::BIGINT, max(avg_arrival_delay_min)
FROM ${delay_by_month_weekday}
