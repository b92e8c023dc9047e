SELECT *,
       count(*) OVER (PARTITION BY id) AS deliveries,
       count(DISTINCT (type, actor_login, repo_name, created_at, public, org)) OVER (PARTITION BY id) AS versions
FROM bronze_events
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY date, hour, created_at, type, actor_login, repo_name, org, public
) = 1
UNION ALL
SELECT *, 1, 1 FROM bronze_events WHERE id IS NULL
