WITH grouped AS (
    SELECT unnest([{'grain': 'month', 'period_no': month}, {'grain': 'weekday', 'period_no': day_of_week},
                   {'grain': 'all', 'period_no': NULL}]) AS k, *
    FROM ${clean_flights}
)
SELECT unnest(k), * EXCLUDE (k) FROM ${group_kpis}
UNION ALL SELECT 'all', NULL, 0, 0, NULL, 0, NULL, NULL, NULL WHERE NOT EXISTS (FROM grouped)
