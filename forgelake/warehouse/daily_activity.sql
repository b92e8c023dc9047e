SELECT date, actor_login, repo_name, type, count(*) AS events, count(org) AS org_events
FROM {{silver_build}}
GROUP BY date, actor_login, repo_name, type
