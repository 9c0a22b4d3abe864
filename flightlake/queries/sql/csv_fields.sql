-- Every line of the three CSV sources. fields is null where the quoting is broken, and holds
-- a null for each unquoted empty field.
SELECT dataset, file_name, line_no, line_text,
       CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*') THEN [
           CASE WHEN starts_with(f, '"') THEN replace(f[2:-3], '""', '"') ELSE nullif(f[:-2], '') END
           FOR f IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),')
       ] END AS fields
FROM (
    SELECT 'flights' AS dataset, * FROM flight_csv_lines
    UNION ALL SELECT 'airlines', * FROM airline_csv_lines
    UNION ALL SELECT 'airports', * FROM airport_csv_lines
)
