-- Of a name that stands twice in a header, the last counts.
WITH lines AS (SELECT * FROM ${csv_fields} WHERE fields IS NOT NULL AND line_text <> ''),
headers AS (
    SELECT dataset, file_name, list(name) AS names, list(position) AS positions
    FROM (
        SELECT dataset, file_name, coalesce(name, '') AS name, max(position) AS position
        FROM lines, unnest(fields) WITH ORDINALITY AS named(name, position)
        WHERE line_no = 1
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT dataset,
       map(names, [CASE WHEN p <= len(fields) THEN coalesce(fields[p], '') END FOR p IN positions]) AS r
FROM lines JOIN headers USING (dataset, file_name)
WHERE line_no <> 1
