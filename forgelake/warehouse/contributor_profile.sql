SELECT * FROM {{top_contributors}} ORDER BY total_events DESC, actor_login LIMIT 20
