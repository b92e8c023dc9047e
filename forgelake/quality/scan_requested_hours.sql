SELECT request_id,
       count(DISTINCT hour_start) AS requested_hours,
       count(hour_start) FILTER (events.date IS NULL) AS missing_hours,
       count(events.date) AS bronze_rows,
       count(DISTINCT actor_login) AS unique_actors
FROM backfill_requests
LEFT JOIN {{requested_hours}} USING (request_id)
LEFT JOIN bronze_events AS events ON hour_start = events.date::TIMESTAMP + to_hours(events.hour)
GROUP BY request_id
