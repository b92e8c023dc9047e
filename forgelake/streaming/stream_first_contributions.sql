SELECT repo_name, actor_login,
       min(created_at) AS first_at,
       first(type ORDER BY created_at, type) AS first_type,
       max(created_at) AS last_at,
       count(*) AS contributions
FROM {{timed_events}}
WHERE type IN ('PushEvent', 'PullRequestEvent')
GROUP BY repo_name, actor_login
