-- Each step holds the least time per pair with exactly that many legs, if it beats all fewer legs.
WITH RECURSIVE routes AS (
    SELECT origin_airport AS a, destination_airport AS b, min(scheduled_time)::BIGINT AS minutes
    FROM ${clean_flights}
    WHERE NOT cancelled AND scheduled_time > 0 AND origin_airport <> destination_airport
    GROUP BY ALL
),
best(a, b, minutes, legs) USING KEY (a, b) AS (
    SELECT *, 1 FROM routes
    UNION ALL
    SELECT longer.* FROM (
        SELECT best.a, routes.b, min(best.minutes + 45 + routes.minutes) AS minutes, max(legs) + 1
        FROM best JOIN routes ON routes.a = best.b
        WHERE routes.b <> best.a
        GROUP BY best.a, routes.b
    ) longer
    LEFT JOIN recurring.best known USING (a, b)
    WHERE known.minutes IS NULL OR longer.minutes < known.minutes
)
SELECT a AS origin_airport, b AS destination_airport, minutes AS travel_minutes, legs FROM best
