WITH grouped AS (
    SELECT struct_pack(origin_airport, origin_airport_name, origin_city, origin_state) AS k, *
    FROM ${flagged_silver}
)
SELECT unnest(k), total_flights AS total_departures, avg_departure_delay_min, avg_arrival_delay_min,
       cancelled_flights, cancellation_rate_pct
FROM ${group_kpis}
