SELECT dataset, file_name,
       count(*) FILTER (line_no = 1 AND fields = header) > 0 AS header_ok,
       count(*) FILTER (line_no <> 1 AND line_text = '') AS empty_lines,
       count(*) FILTER (line_no <> 1 AND fields IS NULL) AS bad_quote_lines,
       count(*) FILTER (line_no <> 1 AND line_text <> '' AND len(fields) < len(header)) AS short_lines,
       count(*) FILTER (line_no <> 1 AND len(fields) > len(header)) AS long_lines,
       count(*) FILTER (line_no <> 1 AND len(fields) = len(header)) AS loadable_lines
FROM ${csv_fields} JOIN ${expected_headers} USING (dataset)
GROUP BY dataset, file_name
