WITH texts AS (
    SELECT date, id, type, actor_login, repo_name, created_at::VARCHAR AS created_at, public::VARCHAR AS public, org
    FROM bronze_events
)
SELECT date, column_name,
       count(*) AS row_count,
       count(*) - count(content) AS null_count,
       count(DISTINCT content) AS distinct_count,
       CASE WHEN column_name NOT IN ('created_at', 'public') THEN count(*) FILTER (content = '') END AS empty_count,
       CASE WHEN column_name NOT IN ('created_at', 'public') THEN max(length(content))::INTEGER END AS max_length
FROM texts
UNPIVOT INCLUDE NULLS (content FOR column_name IN (id, type, actor_login, repo_name, created_at, public, org))
GROUP BY date, column_name
