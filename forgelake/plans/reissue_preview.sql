WITH reissued AS {{typed_reissues}},
old_ids AS (
    SELECT date, hour, id,
           list_sort(list(DISTINCT json_array(type, actor_login, repo_name, created_at, public, org))) AS was
    FROM bronze_events SEMI JOIN reissued USING (date, hour)
    GROUP BY date, hour, id
),
new_ids AS (
    SELECT date, hour, id,
           list_sort(list(DISTINCT json_array(type, actor_login, repo_name, created_at, public, org))) AS becomes
    FROM reissued
    GROUP BY date, hour, id
)
SELECT date, hour,
       count(*) FILTER (was = becomes) AS unchanged,
       count(*) FILTER (was <> becomes) AS changed,
       count(*) FILTER (was IS NULL) AS added,
       count(*) FILTER (becomes IS NULL) AS withdrawn
FROM old_ids FULL JOIN new_ids USING (date, hour, id)
WHERE id IS NOT NULL
GROUP BY date, hour
