WITH stars AS (
    SELECT repo_name, actor_login,
           time_bucket(INTERVAL 15 MINUTE, created_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM {{timed_events}}
    WHERE type = 'WatchEvent'
)
SELECT repo_name, window_start,
       window_start + INTERVAL 1 HOUR AS window_end,
       count(DISTINCT actor_login) AS stargazers
FROM stars
GROUP BY repo_name, window_start
HAVING stargazers >= 10
