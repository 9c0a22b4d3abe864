SELECT * FROM (
    SELECT dataset AS topic, msg_partition, msg_offset, published_at,
           CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'no_value'
                WHEN r IS NULL THEN 'not_object'
                WHEN NOT list_has_any(map_keys(r), header) THEN 'no_known_field' END AS reason,
           coalesce(octet_length(msg_value), 0)::INTEGER AS value_bytes
    FROM ${records_from_messages} JOIN ${expected_headers} USING (dataset)
)
WHERE reason IS NOT NULL
