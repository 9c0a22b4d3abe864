WITH ends AS (
    SELECT airline, flight_number, scheduled_departure, kept, side, code
    FROM ${typed_flights} UNPIVOT (code FOR side IN (origin_airport, destination_airport))
),
uses AS (SELECT * EXCLUDE (kept) FROM ends WHERE regexp_full_match(code, '[0-9]{5}')),
tally AS (
    SELECT u.code, k.code AS iata_code, count(*) AS votes
    FROM (SELECT DISTINCT * FROM uses) u
    JOIN (SELECT DISTINCT * FROM ends WHERE kept) k USING (airline, flight_number, scheduled_departure, side)
    GROUP BY ALL
)
SELECT code AS numeric_code, uses, first(iata_code ORDER BY votes DESC, iata_code) AS iata_code,
       coalesce(max(votes), 0) AS votes, coalesce(sum(votes), 0)::BIGINT AS total_votes
FROM (SELECT code, count(*) AS uses FROM uses GROUP BY code) LEFT JOIN tally USING (code)
GROUP BY code, uses
