WITH entries AS (
    SELECT 'event_types' AS panel, 10 AS shown, type AS label, count AS events,
           NULL::BIGINT AS push_count, NULL::BIGINT AS unique_repos, NULL::BIGINT AS org_events
    FROM {{event_distribution}}
    UNION ALL
    SELECT 'categories', 5, event_category, count, NULL, NULL, NULL FROM {{category_counts}}
    UNION ALL
    SELECT 'repos', 15, repo_name, total_events, push_count, NULL, NULL FROM {{top_repos}}
    UNION ALL
    SELECT 'contributors', 15, actor_login, total_events, push_count, NULL, NULL FROM {{top_contributors}}
    UNION ALL
    SELECT 'contributor_spread', 20, actor_login, total_events, push_count, unique_repos, org_events
    FROM {{top_contributors}}
)
SELECT panel,
       (row_number() OVER (PARTITION BY panel ORDER BY events DESC, label))::INTEGER AS position,
       label, events, push_count, unique_repos, org_events
FROM entries
QUALIFY position <= shown
