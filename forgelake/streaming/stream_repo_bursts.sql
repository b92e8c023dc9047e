WITH paused AS (
    SELECT *,
           date_diff('second', lag(created_at) OVER (PARTITION BY repo_name ORDER BY created_at), created_at)
               AS pause
    FROM {{timed_events}}
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 600) OVER (PARTITION BY repo_name ORDER BY created_at) AS burst FROM paused
)
SELECT repo_name,
       min(created_at) AS burst_start,
       max(created_at) AS burst_end,
       count(*) AS events,
       count(*) FILTER (type = 'PushEvent') AS push_count
FROM numbered
GROUP BY repo_name, burst
HAVING count(*) >= 5
