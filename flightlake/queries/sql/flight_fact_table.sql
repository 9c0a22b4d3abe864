WITH places AS (
    SELECT iata_code, city, state,
           CASE WHEN abs(latitude) <= 90 THEN radians(latitude) END AS lat,
           CASE WHEN abs(longitude) <= 180 THEN radians(longitude) END AS lon
    FROM ${clean_airports}
)
SELECT year, month, flight_date, f.airline, flight_number, origin_airport, destination_airport,
       departure_delay, arrival_delay, cancelled, distance, a.airline AS airline_name,
       o.city AS origin_city, o.state AS origin_state, d.city AS destination_city, d.state AS destination_state,
       3958.8 * atan2(
           sqrt(pow(cos(d.lat) * sin(d.lon - o.lon), 2)
                + pow(cos(o.lat) * sin(d.lat) - sin(o.lat) * cos(d.lat) * cos(d.lon - o.lon), 2)),
           sin(o.lat) * sin(d.lat) + cos(o.lat) * cos(d.lat) * cos(d.lon - o.lon)) AS great_circle_miles
FROM ${clean_flights} f
LEFT JOIN ${clean_airlines} a ON a.iata_code = f.airline
LEFT JOIN places o ON o.iata_code = origin_airport
LEFT JOIN places d ON d.iata_code = destination_airport
