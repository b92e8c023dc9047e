SELECT date, event_category, is_org_event,
       count(*) AS total_events,
       count(DISTINCT actor_login) AS unique_actors,
       count(DISTINCT repo_name) AS unique_repos
FROM {{silver_build}}
GROUP BY CUBE (date, event_category, is_org_event)
HAVING count(*) > 0
