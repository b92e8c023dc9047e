WITH visits AS (
    SELECT actor_login, repo_name, count(*) OVER (PARTITION BY actor_login) AS size
    FROM {{silver_build}}
    GROUP BY actor_login, repo_name
    QUALIFY size >= 5
)
SELECT a.actor_login AS actor_a, b.actor_login AS actor_b,
       count(*) AS shared_repos,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM visits AS a JOIN visits AS b ON a.repo_name = b.repo_name AND a.actor_login < b.actor_login
GROUP BY a.actor_login, b.actor_login, a.size, b.size
HAVING similarity >= 0.5
