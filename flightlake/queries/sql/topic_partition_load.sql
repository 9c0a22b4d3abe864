WITH counted AS (
    SELECT *, count(msg_key) OVER (PARTITION BY topic, msg_partition, msg_key) AS key_messages
    FROM ${all_messages}
)
SELECT topic, msg_partition, count(*) AS messages,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
       count(DISTINCT msg_key) AS distinct_keys, max(key_messages) AS busiest_key_messages,
       round(10000 * count(*) / sum(count(*)) OVER (PARTITION BY topic)) / 100 AS share_pct
FROM counted
GROUP BY topic, msg_partition
