SELECT topic, msg_partition, before + 1 AS first_missing, msg_offset - 1 AS last_missing,
       msg_offset - before - 1 AS missing_count, published_at AS resumed_at
FROM (
    SELECT *, lag(msg_offset) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset) AS before
    FROM ${all_messages}
)
WHERE msg_offset - before > 1
