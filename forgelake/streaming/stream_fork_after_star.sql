SELECT DISTINCT actor_login, repo_name,
       stars.created_at AS starred_at,
       forks.created_at AS forked_at,
       date_diff('second', stars.created_at, forks.created_at) AS wait_seconds
FROM {{timed_events}} AS stars JOIN {{timed_events}} AS forks USING (actor_login, repo_name)
WHERE stars.type = 'WatchEvent' AND forks.type = 'ForkEvent' AND wait_seconds BETWEEN 0 AND 3600
