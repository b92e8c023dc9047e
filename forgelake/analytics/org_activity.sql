WITH events AS (
    SELECT *, count(DISTINCT org) OVER (PARTITION BY actor_login) AS orgs FROM {{silver_build}} WHERE is_org_event
)
SELECT org,
       count(*) FILTER (event_category = 'code') AS code_events,
       count(*) FILTER (event_category = 'review') AS review_events,
       count(*) FILTER (event_category = 'issues') AS issues_events,
       count(*) FILTER (event_category = 'social') AS social_events,
       count(*) FILTER (event_category = 'other') AS other_events,
       count(DISTINCT repo_name) AS unique_repos,
       count(DISTINCT actor_login) AS unique_actors,
       count(DISTINCT actor_login) FILTER (orgs = 1) AS exclusive_actors
FROM events
GROUP BY org
