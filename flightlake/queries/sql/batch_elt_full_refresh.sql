WITH records AS ${records_by_position}, flights AS ${flights_from_records},
     airlines AS ${airlines_from_records}, airports AS ${airports_from_records}
SELECT split_part(table_name, '.', 1) AS schemaname, split_part(table_name, '.', 2) AS tablename, row_count
FROM ${layer_row_counts}
UNION ALL SELECT 'gold', 'airline_performance', count(*) FROM ${airline_performance}
UNION ALL SELECT 'gold', 'airport_delay_summary', count(*) FROM ${airport_delay_summary}
UNION ALL SELECT 'gold', 'delay_by_month_weekday', count(*) FROM ${delay_by_month_weekday}
ORDER BY 1, 2
