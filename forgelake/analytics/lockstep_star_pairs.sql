WITH stars AS (SELECT *, count(*) OVER (PARTITION BY actor_login) AS total FROM {{first_stars}})
SELECT a.actor_login AS actor_a, b.actor_login AS actor_b,
       count(*) AS repos_in_step,
       a.total AS stars_a, b.total AS stars_b
FROM stars AS a JOIN stars AS b ON a.repo_name = b.repo_name AND a.actor_login < b.actor_login
WHERE abs(date_diff('second', a.starred_at, b.starred_at)) <= 900
GROUP BY ALL
HAVING count(*) >= 3
