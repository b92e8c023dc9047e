WITH sightings AS (
    SELECT repo_id, created_at AS valid_from, max(repo_name) AS repo_name
    FROM {{detailed_events}}
    WHERE repo_id IS NOT NULL AND repo_name IS NOT NULL AND created_at IS NOT NULL
    GROUP BY repo_id, created_at
),
renames AS (
    SELECT * FROM sightings
    QUALIFY repo_name IS DISTINCT FROM lag(repo_name) OVER (PARTITION BY repo_id ORDER BY valid_from)
)
SELECT *, valid_to IS NULL AS is_current
FROM (SELECT *, lead(valid_from) OVER (PARTITION BY repo_id ORDER BY valid_from) AS valid_to FROM renames)
