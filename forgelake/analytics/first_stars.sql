-- When each account first starred each repository.
SELECT repo_name, actor_login, min(created_at) AS starred_at
FROM {{timed_events}}
WHERE type = 'WatchEvent'
GROUP BY repo_name, actor_login
