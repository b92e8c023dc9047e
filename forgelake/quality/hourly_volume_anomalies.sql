WITH hours AS (
    SELECT strftime(hour_start, '%Y-%m-%d') AS date,
           hour(hour_start)::INTEGER AS hour,
           isodow(hour_start) > 5 AS weekend,
           events
    FROM {{hourly_volume}}
),
compared AS (SELECT *, median(events) OVER (PARTITION BY hour, weekend) AS expected FROM hours),
scored AS (
    SELECT *,
           (events - expected) / greatest(1, median(abs(events - expected)) OVER (PARTITION BY hour, weekend))
               AS score
    FROM compared
)
SELECT date, hour, events, expected, score,
       CASE WHEN score > 5 THEN 'surge' WHEN score < -5 THEN 'drop' ELSE 'normal' END AS verdict
FROM scored
