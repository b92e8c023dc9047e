SELECT repo_name,
       count(*) AS total_events,
       count(*) FILTER (type = 'PushEvent') AS push_count,
       count(*) FILTER (type = 'WatchEvent') AS star_count,
       count(*) FILTER (type = 'ForkEvent') AS fork_count,
       count(*) FILTER (type = 'PullRequestEvent') AS pr_count,
       count(DISTINCT actor_login) AS unique_contributors,
       max(date) AS last_date
FROM {{silver_build}}
GROUP BY repo_name
