SELECT repo_name, day,
       count(*) AS new_stargazers,
       (sum(count(*)) OVER (PARTITION BY repo_name ORDER BY day))::BIGINT AS total_stargazers
FROM (SELECT repo_name, starred_at::DATE AS day FROM {{first_stars}})
GROUP BY repo_name, day
