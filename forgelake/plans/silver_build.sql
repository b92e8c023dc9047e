SELECT id, type, actor_login, repo_name, created_at, public, org, date, hour,
       string_split(repo_name, '/')[1] AS repo_owner,
       string_split(repo_name, '/')[2] AS repo_short_name,
       hour(created_at)::INTEGER AS hour_of_day,
       isodow(created_at)::INTEGER AS day_of_week,
       CASE
           WHEN type IN ('PushEvent', 'CreateEvent', 'DeleteEvent') THEN 'code'
           WHEN type IN ('PullRequestEvent', 'PullRequestReviewEvent', 'PullRequestReviewCommentEvent')
               THEN 'review'
           WHEN type IN ('IssuesEvent', 'IssueCommentEvent') THEN 'issues'
           WHEN type IN ('WatchEvent', 'ForkEvent', 'PublicEvent') THEN 'social'
           ELSE 'other'
       END AS event_category,
       org IS NOT NULL AS is_org_event
FROM bronze_events
WHERE type IS NOT NULL AND actor_login IS NOT NULL AND repo_name IS NOT NULL
