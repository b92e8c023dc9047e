-- Every hour from the earliest to the latest of the history, with its number of rows.
WITH counts AS (
    SELECT date::TIMESTAMP + to_hours(hour) AS hour_start, count(*) AS events FROM bronze_events GROUP BY ALL
),
span AS (SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM counts)
SELECT hour_start, coalesce(events, 0) AS events FROM span LEFT JOIN counts USING (hour_start)
