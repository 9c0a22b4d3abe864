WITH records AS ${records_by_header}
SELECT stage, topic AS dataset, message_count AS row_count
FROM ${publish_topics}, (VALUES ('topic'), ('bronze')) stages(stage)
WHERE topic <> 'total'
UNION ALL SELECT stage, dataset, row_count FROM ${silver_and_gold_sizes}
