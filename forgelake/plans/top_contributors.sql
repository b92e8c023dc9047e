SELECT actor_login,
       count(*) AS total_events,
       count(DISTINCT repo_name) AS unique_repos,
       count(*) FILTER (type = 'PushEvent') AS push_count,
       count(org) AS org_events
FROM {{silver_build}}
GROUP BY actor_login
ORDER BY total_events DESC, actor_login
LIMIT 100
