-- The cleaned flights with a valid scheduled departure, as due_at and as minutes since 1970.
SELECT *, date_diff('minute', TIMESTAMP '1970-01-01', due_at) AS due
FROM (
    SELECT *, flight_date + to_minutes(scheduled_departure // 100 * 60 + scheduled_departure % 100) AS due_at
    FROM ${clean_flights}
    WHERE flight_date IS NOT NULL AND scheduled_departure BETWEEN 0 AND 2400 AND scheduled_departure % 100 < 60
)
