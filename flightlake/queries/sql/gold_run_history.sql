WITH runs AS (
    SELECT 1 AS visible_run, * FROM ${gold_summaries}
    UNION ALL
    SELECT 3, * FROM (WITH flights AS ${load_raw_layer} FROM ${gold_summaries})
)
SELECT step_no, table_name, visible_run, row_count, flight_total, worst_arrival_delay_min
FROM (VALUES (1, 1), (2, 1), (3, 3), (4, 1)) steps(step_no, visible_run) JOIN runs USING (visible_run)
