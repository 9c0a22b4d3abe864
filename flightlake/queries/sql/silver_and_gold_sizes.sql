-- The row counts of silver and its gold tables, for a table named records.
WITH silver AS ${silver_from_records}
SELECT 'silver' AS stage, 'cleaned_data' AS dataset, count(*) AS row_count, count(*) AS flight_total FROM silver
UNION ALL SELECT 'gold', 'airline_performance', count(DISTINCT (airline, airline_name)), count(*) FROM silver
UNION ALL SELECT 'gold', 'airport_delay_summary',
       count(DISTINCT (origin_airport, origin_airport_name, origin_city, origin_state)), count(*) FROM silver
UNION ALL SELECT 'gold', 'delay_by_month_weekday', count(DISTINCT (month, day_of_week)), count(*) FROM silver
