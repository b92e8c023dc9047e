WITH stars AS (
    SELECT repo_name, actor_login, count(*) OVER (PARTITION BY repo_name) AS size
    FROM {{silver_build}}
    WHERE type = 'WatchEvent'
    GROUP BY repo_name, actor_login
),
pairs AS (
    SELECT a.repo_name, b.repo_name AS related_repo,
           count(*) AS shared_stargazers,
           count(*) / (a.size + b.size - count(*)) AS similarity
    FROM stars AS a JOIN stars AS b ON a.actor_login = b.actor_login AND a.repo_name <> b.repo_name
    GROUP BY a.repo_name, b.repo_name, a.size, b.size
    HAVING count(*) >= 2
)
SELECT repo_name,
       (row_number() OVER (PARTITION BY repo_name ORDER BY similarity DESC, related_repo))::INTEGER AS position,
       related_repo, shared_stargazers, similarity
FROM pairs
QUALIFY position <= 5
