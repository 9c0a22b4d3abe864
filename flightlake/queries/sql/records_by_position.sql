SELECT dataset, map(header, fields) AS r
FROM ${csv_fields} JOIN ${expected_headers} USING (dataset)
WHERE line_no <> 1 AND len(fields) = len(header)
