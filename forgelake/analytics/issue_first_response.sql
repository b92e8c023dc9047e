WITH events AS (
    SELECT repo_id, issue_number AS number, type, action, actor_login, created_at
    FROM {{detailed_events}}
    WHERE repo_id IS NOT NULL AND issue_number IS NOT NULL AND actor_login IS NOT NULL AND created_at IS NOT NULL
),
issues AS (
    SELECT repo_id, number, created_at AS opened_at, actor_login AS author
    FROM events
    WHERE type = 'IssuesEvent' AND action = 'opened'
    QUALIFY row_number() OVER (PARTITION BY repo_id, number ORDER BY created_at, actor_login) = 1
)
SELECT issues.repo_id, issues.number, opened_at, author,
       min(date_diff('second', opened_at, created_at)) AS response_seconds,
       count(DISTINCT actor_login) AS responders
FROM issues
LEFT JOIN events
    ON events.repo_id = issues.repo_id AND events.number = issues.number AND type = 'IssueCommentEvent'
    AND created_at >= opened_at AND actor_login <> author AND NOT ends_with(actor_login, '[bot]')
GROUP BY ALL
