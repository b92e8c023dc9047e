WITH events AS (SELECT * FROM {{detailed_events}} WHERE repo_id IS NOT NULL AND created_at IS NOT NULL),
openings AS (
    SELECT repo_id, number, min(created_at) AS opened_at
    FROM events
    WHERE type = 'PullRequestEvent' AND action = 'opened' AND number IS NOT NULL
    GROUP BY repo_id, number
),
reviews AS (
    SELECT repo_id, openings.number, min(created_at) AS first_review_at
    FROM events JOIN openings USING (repo_id)
    WHERE type = 'PullRequestReviewEvent' AND pull_request_number = openings.number AND created_at >= opened_at
    GROUP BY ALL
),
closings AS (
    SELECT repo_id, number, max(created_at) AS closed_at, bool_or(merged) AS was_merged
    FROM events JOIN openings USING (repo_id, number)
    WHERE type = 'PullRequestEvent' AND action = 'closed' AND created_at >= opened_at
    GROUP BY ALL
)
SELECT repo_id, number, opened_at, first_review_at, closed_at,
       date_diff('second', opened_at, closed_at) AS lead_seconds,
       coalesce(was_merged, false) AS merged
FROM openings LEFT JOIN reviews USING (repo_id, number) LEFT JOIN closings USING (repo_id, number)
