SELECT actor_login,
       (row_number() OVER (ORDER BY total_events DESC, actor_login))::INTEGER AS position,
       total_events, unique_repos, push_count, org_events
FROM {{top_contributors}}
