SELECT dataset AS topic, field_name, list_contains(header, field_name) AS is_known,
       count(*) AS messages, min(published_at) AS first_seen_at, max(published_at) AS last_seen_at
FROM (SELECT dataset, published_at, unnest(map_keys(r)) AS field_name FROM ${records_from_messages})
JOIN ${expected_headers} USING (dataset)
GROUP BY ALL
