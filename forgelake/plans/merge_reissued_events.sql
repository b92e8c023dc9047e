WITH winners AS (
    SELECT *
    FROM {{typed_columns}}
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY date DESC, hour DESC, created_at, type, actor_login, repo_name, org, public
    ) = 1
)
SELECT *, 'kept' AS action FROM bronze_events ANTI JOIN winners USING (id)
UNION ALL
SELECT *, 'updated' FROM winners SEMI JOIN bronze_events USING (id)
UNION ALL
SELECT *, 'inserted' FROM winners ANTI JOIN bronze_events USING (id)
