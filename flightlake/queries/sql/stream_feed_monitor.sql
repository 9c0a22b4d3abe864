WITH flights AS ${streamed_flights},
days AS (
    SELECT published_at::DATE AS publish_date, count(*) AS messages, count(*) - count(r) AS unreadable
    FROM ${records_from_messages} WHERE dataset = 'flights' GROUP BY 1
),
unusable AS (SELECT published_at::DATE AS publish_date, count(*) AS n FROM ${rejected_flights} GROUP BY 1)
SELECT days.*, coalesce(n, 0) - unreadable AS rejected,
       round(10000 * coalesce(n, 0) / messages) / 100 AS unusable_pct, unusable_pct >= 1 AS alert
FROM days LEFT JOIN unusable USING (publish_date)
