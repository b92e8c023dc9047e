SELECT date, hour,
       (row_number() OVER (PARTITION BY date, hour ORDER BY count(*) DESC, repo_name))::INTEGER AS position,
       repo_name,
       count(*) AS total_events,
       count(*) FILTER (type = 'PushEvent') AS push_count,
       count(*) FILTER (type = 'WatchEvent') AS star_count,
       count(*) FILTER (type = 'ForkEvent') AS fork_count,
       count(*) FILTER (type = 'PullRequestEvent') AS pr_count,
       count(DISTINCT actor_login) AS unique_contributors
FROM {{silver_build}}
GROUP BY date, hour, repo_name
QUALIFY position <= 100
