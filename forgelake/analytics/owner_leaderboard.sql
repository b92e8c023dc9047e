WITH events AS (SELECT *, count(*) OVER (PARTITION BY repo_name) AS repo_events FROM {{silver_build}})
SELECT repo_owner,
       count(*) AS total_events,
       count(*) FILTER (type = 'WatchEvent') AS star_count,
       count(DISTINCT repo_name) AS unique_repos,
       count(DISTINCT actor_login) AS unique_actors,
       first(repo_name ORDER BY repo_events DESC, repo_name) AS top_repo,
       rank() OVER (ORDER BY count(*) DESC) AS owner_rank
FROM events
GROUP BY repo_owner
