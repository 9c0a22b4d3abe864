WITH silver AS ${bronze_to_silver},
measured(metric, metric_value) AS (
    SELECT 'row_count', count(*)::DOUBLE FROM silver
    UNION ALL SELECT 'flight_date_completeness_pct',
        round(10000 * count(try(make_date(year, month, day))) FILTER (year BETWEEN 1 AND 9999)
              / nullif(count(*), 0)) / 100 FROM silver
    UNION ALL SELECT 'iata_uniqueness_pct',
        round(10000 * count(DISTINCT airline) / nullif(count(DISTINCT (airline, airline_name)), 0)) / 100 FROM silver
    UNION ALL SELECT 'rejection_rate_pct',
        round(10000 * count(*) FILTER (
            NOT regexp_full_match(origin_airport, '[A-Z]{3}') OR NOT regexp_full_match(destination_airport, '[A-Z]{3}')
        ) / nullif(count(*), 0)) / 100 FROM ${topics_to_bronze}
    UNION ALL SELECT 'departure_delay_completeness_pct',
        round(10000 * count(departure_delay) / nullif(count(*), 0)) / 100 FROM silver WHERE cancelled = 0
)
SELECT * FROM ${judged_metrics}
