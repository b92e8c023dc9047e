WITH stars AS (
    SELECT *, (SELECT max(date) FROM bronze_events)::DATE - date::DATE AS age
    FROM {{silver_build}}
    WHERE type = 'WatchEvent'
),
weekly AS (
    SELECT repo_name,
           count(DISTINCT actor_login) FILTER (age < 7) AS recent_stars,
           count(DISTINCT actor_login) FILTER (age BETWEEN 7 AND 13) AS prior_stars,
           recent_stars - prior_stars AS growth
    FROM stars
    GROUP BY repo_name
)
SELECT repo_name,
       (row_number() OVER (ORDER BY growth DESC, repo_name))::INTEGER AS position,
       recent_stars, prior_stars, growth
FROM weekly
WHERE growth > 0
QUALIFY position <= 100
