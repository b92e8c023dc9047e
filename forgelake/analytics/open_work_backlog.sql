WITH actions AS (
    SELECT repo_id, created_at, action = 'closed' AS closes,
           date_trunc('hour', created_at) AS hour_start,
           CASE type WHEN 'PullRequestEvent' THEN 'pull_request' ELSE 'issue' END AS kind,
           CASE type WHEN 'PullRequestEvent' THEN number WHEN 'IssuesEvent' THEN issue_number END AS item
    FROM {{detailed_events}}
    WHERE action IN ('opened', 'reopened', 'closed') AND repo_id IS NOT NULL AND created_at IS NOT NULL
      AND item IS NOT NULL
), states AS (
    SELECT repo_id, kind, hours.hour_start,
           bool_or(actions.hour_start = hours.hour_start) AS touched,
           last(NOT closes ORDER BY created_at, closes) FILTER (actions.hour_start <= hours.hour_start) AS open_after,
           last(NOT closes ORDER BY created_at, closes) FILTER (actions.hour_start < hours.hour_start) AS open_before
    FROM (SELECT DISTINCT repo_id, kind, hour_start FROM actions) hours JOIN actions USING (repo_id, kind)
    GROUP BY repo_id, kind, hours.hour_start, item
)
SELECT repo_id, kind, hour_start,
       count(*) FILTER (touched) AS touched_items,
       count(*) FILTER (open_after) AS open_items,
       open_items - count(*) FILTER (open_before) AS net_change
FROM states
GROUP BY repo_id, kind, hour_start
