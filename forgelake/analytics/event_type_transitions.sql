WITH moves AS (
    SELECT lag(type) OVER steps AS from_type,
           type AS to_type,
           date_diff('second', lag(created_at) OVER steps, created_at) AS pause
    FROM (SELECT DISTINCT actor_login, repo_name, created_at, type FROM {{timed_events}})
    WINDOW steps AS (PARTITION BY actor_login, repo_name ORDER BY created_at, type)
)
SELECT from_type, to_type,
       count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS probability,
       avg(pause) AS mean_seconds
FROM moves
WHERE from_type IS NOT NULL
GROUP BY from_type, to_type
