WITH shares AS (
    SELECT airline, year, month, band, count(*) AS flights,
           (count(*) FILTER (arrival_delay BETWEEN lowest AND highest) + 0.5) / (count(*) + 2) AS share
    FROM ${clean_flights},
         (VALUES (1, -2147483648, 0), (2, 1, 14), (3, 15, 59), (4, 60, 2147483647)) bands(band, lowest, highest)
    WHERE NOT cancelled AND flight_date IS NOT NULL AND arrival_delay IS NOT NULL
    GROUP BY ALL
)
SELECT m.airline, m.year, m.month, m.flights,
       sum((m.share - e.share) * ln(m.share / e.share)) AS stability_index
FROM shares m LEFT JOIN shares e
    ON e.airline = m.airline AND e.band = m.band AND e.year * 12 + e.month = m.year * 12 + m.month - 1
GROUP BY ALL
