SELECT repo_id,
       first(repo_name ORDER BY created_at DESC NULLS LAST, repo_name DESC) AS repo_name,
       count(DISTINCT repo_name) AS names,
       count(*) AS total_events
FROM {{detailed_events}}
WHERE repo_id IS NOT NULL AND type IS NOT NULL AND actor_login IS NOT NULL AND repo_name IS NOT NULL
GROUP BY repo_id
ORDER BY total_events DESC, repo_id
LIMIT 100
