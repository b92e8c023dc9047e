WITH events AS (
    SELECT *,
           doc -> CASE type WHEN 'PullRequestEvent' THEN '$.payload.pull_request'
                            WHEN 'PullRequestReviewEvent' THEN '$.payload.review'
                            WHEN 'IssuesEvent' THEN '$.payload.issue'
                            ELSE '$.payload.comment' END AS part,
           CASE type WHEN 'PullRequestEvent' THEN 'pull_requests' WHEN 'PullRequestReviewEvent' THEN 'reviews'
                     WHEN 'IssuesEvent' THEN 'issues' WHEN 'IssueCommentEvent' THEN 'comments' END AS table_name
    FROM {{detailed_events}}
)
SELECT line_id, table_name, repo_id, actor_login, created_at, action,
       CASE table_name WHEN 'pull_requests' THEN number WHEN 'reviews' THEN pull_request_number
                       ELSE issue_number END AS number,
       CASE WHEN table_name IN ('pull_requests', 'issues') AND json_type(part, '$.title') = 'VARCHAR'
            THEN part ->> '$.title' END AS title,
       CASE WHEN table_name <> 'reviews' AND json_type(part, '$.body') = 'VARCHAR' THEN part ->> '$.body' END AS body,
       CASE WHEN table_name = 'pull_requests' THEN merged END AS merged,
       CASE WHEN table_name = 'pull_requests' AND json_type(part, '$.additions') LIKE '%BIGINT'
            THEN try_cast(part ->> '$.additions' AS BIGINT) END AS additions,
       CASE WHEN table_name = 'pull_requests' AND json_type(part, '$.deletions') LIKE '%BIGINT'
            THEN try_cast(part ->> '$.deletions' AS BIGINT) END AS deletions,
       CASE WHEN table_name = 'reviews' AND json_type(part, '$.state') = 'VARCHAR' THEN part ->> '$.state' END AS state,
       CASE WHEN table_name = 'issues' AND json_type(part, '$.labels') = 'ARRAY'
            THEN [entry ->> '$.name' FOR entry IN json_extract(part, '$.labels[*]')
                  IF json_type(entry, '$.name') = 'VARCHAR'] END AS labels
FROM events
WHERE table_name IS NOT NULL
