SELECT cancellation_reason, count(*) AS row_count FROM flights GROUP BY 1 ORDER BY 2 DESC, 1 NULLS FIRST
