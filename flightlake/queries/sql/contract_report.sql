WITH cleaned AS ${clean_flights},
measured(metric, metric_value) AS (
    SELECT 'row_count', count(*)::DOUBLE FROM cleaned
    UNION ALL SELECT 'flight_date_completeness_pct',
        round(10000 * count(flight_date) / nullif(count(*), 0)) / 100 FROM cleaned
    UNION ALL SELECT 'iata_uniqueness_pct',
        round(10000 * count(DISTINCT iata_code) / nullif(count(*), 0)) / 100 FROM ${airline_performance}
    UNION ALL SELECT 'rejection_rate_pct',
        round(10000 * count(*) FILTER (invalid_code) / nullif(count(*), 0)) / 100 FROM ${typed_flights}
    UNION ALL SELECT 'departure_delay_completeness_pct',
        round(10000 * count(departure_delay) / nullif(count(*), 0)) / 100 FROM cleaned WHERE NOT cancelled
)
SELECT * FROM ${judged_metrics}
