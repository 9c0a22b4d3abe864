WITH counted AS (
    SELECT column_name, value, count(*) AS n
    FROM flights UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
       coalesce(sum(n) FILTER (trim(value, ' ') = ''), 0)::BIGINT AS blank_count,
       count(value) AS distinct_values,
       max(length(value))::INTEGER AS max_length,
       first(value ORDER BY n DESC, value) FILTER (trim(value, ' ') <> '') AS top_value,
       coalesce(max(n) FILTER (trim(value, ' ') <> ''), 0) AS top_count
FROM (SELECT lower(unnest(header)) AS column_name FROM ${expected_headers} WHERE dataset = 'flights')
LEFT JOIN counted USING (column_name)
GROUP BY column_name
