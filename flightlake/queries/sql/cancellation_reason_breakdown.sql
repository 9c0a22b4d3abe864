SELECT month,
       CASE upper(cancellation_reason) WHEN 'A' THEN 'Airline/Carrier' WHEN 'B' THEN 'Weather'
            WHEN 'C' THEN 'National Air System' WHEN 'D' THEN 'Security' ELSE 'Unknown' END AS reason_name,
       count(*) AS cancelled_flights,
       round(10000 * count(*) / sum(count(*)) OVER (PARTITION BY month)) / 100 AS share_pct
FROM ${clean_flights}
WHERE cancelled
GROUP BY 1, 2
