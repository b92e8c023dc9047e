SELECT date_trunc('hour', created_at) AS hour_start,
       count(*) AS total_events,
       count(*) FILTER (type = 'PushEvent') AS push_count,
       count(DISTINCT actor_login) AS unique_actors
FROM {{timed_events}}
GROUP BY hour_start
