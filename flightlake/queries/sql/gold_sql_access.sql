WITH answers AS (
    SELECT 'airline_delay_report' AS question,
           row_number() OVER (ORDER BY avg_arrival_delay_min DESC NULLS FIRST, iata_code) AS row_no,
           airline_name, avg_arrival_delay_min, on_time_rate_pct, cancellation_rate_pct
    FROM ${airline_performance} QUALIFY row_no <= 10
    UNION ALL BY NAME
    SELECT 'worst_airports' AS question,
           row_number() OVER (ORDER BY avg_departure_delay_min DESC NULLS FIRST, iata_code) AS row_no,
           airport_name, city, state, avg_departure_delay_min, total_departures
    FROM ${airport_delay_summary} QUALIFY row_no <= 20
    UNION ALL BY NAME
    SELECT 'delay_heatmap' AS question, row_number() OVER (ORDER BY month, day_of_week) AS row_no,
           month, day_name, avg_arrival_delay_min, cancellation_rate_pct
    FROM ${delay_by_month_weekday}
)
SELECT question, row_no::INTEGER AS row_no, airline_name, airport_name, city, state, month, day_name,
       total_departures, avg_arrival_delay_min, avg_departure_delay_min, on_time_rate_pct, cancellation_rate_pct
FROM answers
