WITH dated AS (SELECT * FROM ${clean_flights} WHERE flight_date IS NOT NULL),
days AS (WITH grouped AS (SELECT struct_pack(airline, flight_date) AS k, * FROM dated) FROM ${group_kpis}),
weeks AS (
    WITH grouped AS (
        SELECT {'airline': airline, 'flight_date': flight_date + later::INTEGER} AS k, dated.*
        FROM dated, range(7) days_on(later)
    )
    FROM ${group_kpis}
)
SELECT unnest(k), d.total_flights, d.avg_arrival_delay_min, w.total_flights AS flights_7d,
       w.avg_arrival_delay_min AS avg_arrival_delay_7d_min, w.cancellation_rate_pct AS cancellation_rate_7d_pct
FROM days d JOIN weeks w USING (k)
