WITH reissued AS {{typed_reissues}},
verdicts AS (SELECT date, hour, NOT bool_or(bad_time) AS accepted FROM reissued GROUP BY date, hour),
accepted AS (SELECT date, hour FROM verdicts WHERE accepted),
stored AS (
    SELECT date, hour, id, type, actor_login, repo_name FROM bronze_events ANTI JOIN accepted USING (date, hour)
    UNION ALL
    SELECT date, hour, id, type, actor_login, repo_name FROM reissued SEMI JOIN accepted USING (date, hour)
),
counts AS (
    SELECT date, hour,
           count(*) AS bronze_rows,
           count(type || actor_login || repo_name) AS silver_rows,
           count(DISTINCT id) AS distinct_ids
    FROM stored
    GROUP BY date, hour
)
SELECT date, hour,
       CASE WHEN accepted IS NULL THEN 'kept' WHEN NOT accepted THEN 'rejected'
            WHEN known THEN 'replaced' ELSE 'added' END AS status,
       coalesce(bronze_rows, 0) AS bronze_rows,
       coalesce(silver_rows, 0) AS silver_rows,
       coalesce(distinct_ids, 0) AS distinct_ids
FROM (SELECT DISTINCT date, hour, true AS known FROM bronze_events)
FULL JOIN verdicts USING (date, hour)
LEFT JOIN counts USING (date, hour)
