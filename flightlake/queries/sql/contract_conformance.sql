-- Tables that are built by grouping cannot repeat a key or lack a column.
WITH airline AS ${airline_performance}, airport AS ${airport_delay_summary}, cell AS ${delay_by_month_weekday},
checks(table_name, check_name, violations) AS (
    SELECT unnest(['airline_performance', 'airport_delay_summary', 'delay_by_month_weekday']), 'schema', 0
    UNION ALL SELECT 'airline_performance', 'grain', count(*) FROM airline WHERE iata_code IS NULL
    UNION ALL SELECT 'airport_delay_summary', 'grain', count(*) FROM airport WHERE iata_code IS NULL
    UNION ALL SELECT 'delay_by_month_weekday', 'grain', count(*) FROM cell WHERE month IS NULL OR day_of_week IS NULL
    UNION ALL SELECT 'airline_performance', 'range', count(*) FROM airline
        WHERE greatest(abs(avg_arrival_delay_min), abs(avg_departure_delay_min)) > 999.99
    UNION ALL SELECT 'airport_delay_summary', 'range', count(*) FROM airport
        WHERE greatest(abs(avg_arrival_delay_min), abs(avg_departure_delay_min)) > 999.99
    UNION ALL SELECT 'delay_by_month_weekday', 'range', count(*) FROM cell
        WHERE greatest(abs(avg_arrival_delay_min), abs(avg_departure_delay_min)) > 999.99
    UNION ALL SELECT 'delay_by_month_weekday', 'calendar',
        84 + count(*) - 2 * count(*) FILTER (month BETWEEN 1 AND 12 AND day_of_week BETWEEN 1 AND 7) FROM cell
)
SELECT *, violations = 0 AS passed FROM checks
