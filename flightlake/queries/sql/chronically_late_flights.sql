SELECT airline, flight_number, origin_airport, destination_airport, count(*) AS service_days,
       count(*) FILTER (mark = 'x') AS bad_days,
       list_max([length(run) FOR run IN string_split(string_agg(mark, '' ORDER BY flight_date), '.')])
           AS longest_bad_run
FROM (
    SELECT airline, flight_number, origin_airport, destination_airport, flight_date,
           if(bool_or(cancelled OR arrival_delay >= 15), 'x', '.') AS mark
    FROM ${clean_flights}
    WHERE flight_date IS NOT NULL AND flight_number IS NOT NULL
    GROUP BY ALL
)
GROUP BY airline, flight_number, origin_airport, destination_airport
HAVING service_days >= 10 AND 2 * bad_days > service_days
