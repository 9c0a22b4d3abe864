-- The rows of a table named measured, each against its threshold.
SELECT metric, metric_value::DOUBLE AS metric_value, comparator, threshold::DOUBLE AS threshold,
       coalesce(CASE comparator WHEN '>' THEN metric_value > threshold WHEN '<' THEN metric_value < threshold
                                ELSE metric_value = threshold END, false) AS passed
FROM measured JOIN (
    VALUES ('row_count', '>', 5000000), ('flight_date_completeness_pct', '>', 99.9), ('iata_uniqueness_pct', '=', 100),
           ('rejection_rate_pct', '<', 1), ('departure_delay_completeness_pct', '>', 99)
) limits(metric, comparator, threshold) USING (metric)
