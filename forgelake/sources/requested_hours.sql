-- One row per request and hour that it covers.
SELECT request_id, hour_start, strftime(hour_start, '%Y-%m-%d-%-H.json.gz') AS file_name
FROM (
    SELECT request_id,
           unnest(generate_series(date_trunc('hour', first_hour), date_trunc('hour', last_hour), INTERVAL 1 HOUR))
               AS hour_start
    FROM backfill_requests
)
