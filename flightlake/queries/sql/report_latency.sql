WITH flights AS ${streamed_flights},
sorted AS (
    SELECT airline, count(*) AS n, list_sort(list(epoch_ms(published_at) // 60000 - due)) AS minutes
    FROM ${scheduled_flights}
    GROUP BY airline
)
SELECT airline, n AS reports, minutes[(50 * n + 99) // 100] AS p50_min,
       minutes[(90 * n + 99) // 100] AS p90_min, minutes[(99 * n + 99) // 100] AS p99_min,
       minutes[n] AS max_min
FROM sorted
