WITH lags AS (
    SELECT date, date_diff('hour', date_trunc('hour', created_at), date::TIMESTAMP + to_hours(hour)) AS hours
    FROM bronze_events
)
SELECT date,
       CASE WHEN hours IS NULL THEN 'unknown' WHEN hours < 0 THEN 'early' WHEN hours = 0 THEN 'on_time'
            WHEN hours = 1 THEN 'next_hour' WHEN hours < 24 THEN 'hours_late' ELSE 'days_late' END AS lateness,
       count(*) AS events,
       count(*) / sum(count(*)) OVER (PARTITION BY date) AS share,
       max(hours) AS max_lag_hours
FROM lags
GROUP BY date, lateness
