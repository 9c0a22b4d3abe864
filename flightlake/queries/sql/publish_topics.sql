SELECT coalesce(dataset, 'total') AS topic, count(r) AS message_count
FROM ${expected_headers} LEFT JOIN ${records_by_header} USING (dataset)
GROUP BY ROLLUP (dataset)
