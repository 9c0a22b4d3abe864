WITH factors(factor) AS (VALUES ('airline'), ('origin_airport'), ('month'), ('day_of_week')),
delays AS (
    SELECT factor, arrival_delay AS delay,
           CASE factor WHEN 'airline' THEN airline WHEN 'origin_airport' THEN origin_airport
                       WHEN 'month' THEN month::VARCHAR ELSE day_of_week::VARCHAR END AS level
    FROM ${clean_flights}, factors
    WHERE NOT cancelled AND arrival_delay IS NOT NULL
),
means AS (
    SELECT *, avg(delay) OVER (PARTITION BY factor, level) AS of_group, avg(delay) OVER (PARTITION BY factor) AS of_all
    FROM delays
),
squares AS (
    SELECT factor, count(*) AS n, count(DISTINCT [level]) AS k,
           sum((of_group - of_all) ** 2) AS b, sum((delay - of_group) ** 2) AS w,
           count(DISTINCT delay) AS delays, count(DISTINCT (level, delay)) AS cells
    FROM means GROUP BY factor
)
SELECT factor, coalesce(n, 0) AS flights, coalesce(k, 0) AS group_count,
       CASE WHEN delays > 1 THEN 100 * b / (b + w) END AS explained_pct,
       CASE WHEN k > 1 AND cells > k THEN b / (k - 1) / (w / (n - k)) END AS f_statistic
FROM factors LEFT JOIN squares USING (factor)
