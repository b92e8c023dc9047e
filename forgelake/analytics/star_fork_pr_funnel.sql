WITH stars AS {{first_stars}},
forks AS (
    SELECT repo_name, actor_login, min(created_at) AS forked_at
    FROM {{timed_events}} JOIN stars USING (repo_name, actor_login)
    WHERE type = 'ForkEvent' AND created_at >= starred_at
    GROUP BY ALL
),
requests AS (
    SELECT repo_name, actor_login, min(created_at) AS requested_at
    FROM {{timed_events}} JOIN forks USING (repo_name, actor_login)
    WHERE type = 'PullRequestEvent' AND created_at >= forked_at
    GROUP BY ALL
)
SELECT repo_name,
       count(*) AS starred,
       count(forked_at) AS forked,
       count(requested_at) AS contributed,
       count(requested_at) / count(*) AS conversion
FROM stars LEFT JOIN forks USING (repo_name, actor_login) LEFT JOIN requests USING (repo_name, actor_login)
GROUP BY repo_name
