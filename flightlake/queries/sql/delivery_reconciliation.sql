WITH reports AS (
    SELECT 'table' AS source, * FROM ${clean_flights}
    UNION ALL BY NAME
    SELECT 'csv' AS source, * FROM (WITH flights AS ${read_flights_by_header} FROM ${clean_flights})
    UNION ALL BY NAME
    SELECT 'topic' AS source, * FROM (WITH flights AS ${streamed_flights} FROM ${clean_flights})
),
per_source AS (
    SELECT year, month, flight_date, airline, flight_number, origin_airport, source,
           list_sort(list(DISTINCT [departure_delay, arrival_delay, cancelled::INT]::VARCHAR)) AS outcomes
    FROM reports
    WHERE flight_date IS NOT NULL AND flight_number IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT year, month, list(source) AS sources, count(DISTINCT outcomes) AS accounts
    FROM per_source
    GROUP BY year, month, flight_date, airline, flight_number, origin_airport
)
SELECT year, month, count(*) AS flights,
       count(*) FILTER ('table' IN sources) AS in_table,
       count(*) FILTER ('csv' IN sources) AS in_csv,
       count(*) FILTER ('topic' IN sources) AS in_topic,
       count(*) FILTER (len(sources) > 1) AS shared_flights,
       count(*) FILTER (accounts > 1) AS conflicting_flights
FROM compared
GROUP BY year, month
