WITH paused AS (
    SELECT *,
           date_diff('second', lag(created_at) OVER (PARTITION BY actor_login ORDER BY created_at), created_at)
               AS pause
    FROM {{timed_events}}
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY actor_login ORDER BY created_at) AS session
    FROM paused
)
SELECT actor_login,
       min(created_at) AS session_start,
       max(created_at) AS session_end,
       count(*) AS events,
       count(*) FILTER (type = 'PushEvent') AS push_count,
       count(DISTINCT repo_name) AS unique_repos
FROM numbered
GROUP BY actor_login, session
