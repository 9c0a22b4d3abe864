SELECT 'flights' AS topic, * FROM flight_messages
UNION ALL SELECT 'airlines', * FROM airline_messages
UNION ALL SELECT 'airports', * FROM airport_messages
