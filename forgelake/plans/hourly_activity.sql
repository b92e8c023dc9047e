SELECT hour_of_day,
       count(*) AS total_events,
       count(*) FILTER (type = 'PushEvent') AS push_count,
       count(DISTINCT actor_login) AS unique_actors
FROM {{silver_build}}
GROUP BY hour_of_day
ORDER BY hour_of_day NULLS LAST
