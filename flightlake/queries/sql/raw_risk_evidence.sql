SELECT 'cancelled_missing_delay' AS risk,
       count(*) FILTER (cancelled = '1' AND coalesce(length(arrival_delay), 0) = 0) AS row_count
FROM flights
UNION ALL
SELECT 'non_iata_origin', count(*) FILTER (NOT regexp_full_match(origin_airport, '[^0-9]{3}')) FROM flights
