SELECT flight_date, airline, flight_number, origin_airport, count(*) AS reports, count(DISTINCT f) AS versions,
       min(arrival_delay) AS min_arrival_delay, max(arrival_delay) AS max_arrival_delay
FROM ${clean_flights} f
WHERE flight_date IS NOT NULL AND flight_number IS NOT NULL
GROUP BY flight_date, airline, flight_number, origin_airport
HAVING count(*) > 1
