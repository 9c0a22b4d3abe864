WITH grouped AS (
    SELECT struct_pack(year, month, airline) AS k, * FROM ${clean_flights}
    WHERE flight_date IS NOT NULL AND NOT cancelled
),
ranked AS (
    SELECT unnest(k), operated_flights, on_time_rate_pct,
           (rank() OVER (PARTITION BY k.year, k.month ORDER BY on_time_rate_pct DESC))::INTEGER AS month_rank
    FROM ${group_kpis}
)
SELECT this.*, before.month_rank AS previous_rank
FROM ranked this LEFT JOIN ranked before
    ON before.airline = this.airline AND before.year * 12 + before.month + 1 = this.year * 12 + this.month
