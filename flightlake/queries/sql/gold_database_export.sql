SELECT table_name, airline, airline_name, origin_airport, origin_airport_name, origin_city, origin_state, month,
       day_of_week, total_flights, total_departures, cancelled_flights, cancellation_rate_pct, operated_flights,
       avg_arrival_delay_min, avg_departure_delay_min, on_time_rate_pct
FROM (
    SELECT 'gold_airline_performance' AS table_name, * FROM ${silver_airline_performance}
    UNION ALL BY NAME SELECT 'gold_airport_delay_summary' AS table_name, * FROM ${silver_airport_summary}
    UNION ALL BY NAME SELECT 'gold_delay_by_month_weekday' AS table_name, * FROM ${silver_month_weekday}
)
