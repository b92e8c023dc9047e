SELECT count(*) AS total_events,
       least(count(DISTINCT repo_name), 100) AS total_repos_tracked,
       least(count(DISTINCT actor_login), 100) AS total_contributors_tracked,
       (SELECT type FROM {{most_common_event}}) AS most_common_event
FROM {{silver_build}}
