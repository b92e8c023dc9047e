WITH ranked AS (
    SELECT date, repo_name,
           count(*) AS total_events,
           row_number() OVER (PARTITION BY date ORDER BY count(*) DESC, repo_name) AS position
    FROM {{silver_build}}
    GROUP BY date, repo_name
)
SELECT ranked.*, earlier.position AS previous_position, earlier.position - ranked.position AS movement
FROM ranked
LEFT JOIN ranked AS earlier ON earlier.repo_name = ranked.repo_name AND earlier.date::DATE = ranked.date::DATE - 1
WHERE ranked.position <= 100
