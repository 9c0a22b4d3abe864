SELECT 'raw.flights' AS table_name, count(*) AS row_count FROM flights
UNION ALL SELECT 'raw.airlines', count(*) FROM airlines
UNION ALL SELECT 'raw.airports', count(*) FROM airports
UNION ALL SELECT 'cleaned.flights', count(*) FROM ${clean_flights}
UNION ALL SELECT 'cleaned.airlines', count(*) FROM ${clean_airlines}
UNION ALL SELECT 'cleaned.airports', count(*) FROM ${clean_airports}
