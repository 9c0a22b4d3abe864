WITH grouped AS (SELECT struct_pack(airline, airline_name) AS k, * FROM ${flagged_silver})
SELECT unnest(k), * EXCLUDE (k) FROM ${group_kpis}
