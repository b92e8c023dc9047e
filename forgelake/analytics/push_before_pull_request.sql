WITH requests AS (
    SELECT DISTINCT repo_name, actor_login, created_at FROM {{timed_events}} WHERE type = 'PullRequestEvent'
),
pushes AS (
    SELECT repo_name, created_at AS pushed_at, min(actor_login) AS pushed_by
    FROM {{timed_events}}
    WHERE type = 'PushEvent'
    GROUP BY repo_name, created_at
)
SELECT requests.*, pushed_at, pushed_by, date_diff('second', pushed_at, created_at) AS seconds_since_push
FROM requests ASOF LEFT JOIN pushes ON requests.repo_name = pushes.repo_name AND created_at >= pushed_at
