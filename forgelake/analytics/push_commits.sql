WITH entries AS (
    SELECT repo_id, ref, created_at, unnest(json_extract(doc, '$.payload.commits[*]')) AS entry
    FROM {{detailed_events}}
    WHERE type = 'PushEvent' AND repo_id IS NOT NULL
)
SELECT repo_id,
       entry ->> '$.sha' AS sha,
       min(entry ->> '$.author.email') FILTER (json_type(entry, '$.author.email') = 'VARCHAR') AS author_email,
       min(entry ->> '$.message') FILTER (json_type(entry, '$.message') = 'VARCHAR') AS message,
       min(created_at) AS first_pushed_at,
       count(DISTINCT ref) AS branches
FROM entries
WHERE json_type(entry, '$.sha') = 'VARCHAR'
GROUP BY repo_id, sha
