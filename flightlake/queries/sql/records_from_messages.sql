-- Each message with its JSON object as a map of text; null if it holds no object.
SELECT topic AS dataset, msg_partition, msg_offset, published_at, msg_value,
       CASE WHEN encode(text) = msg_value AND json_valid(text) AND regexp_matches(text, '^\s*\{')
            THEN text::JSON::MAP(VARCHAR, VARCHAR) END AS r
FROM (SELECT *, decode(msg_value, 'replace') AS text FROM ${all_messages})
