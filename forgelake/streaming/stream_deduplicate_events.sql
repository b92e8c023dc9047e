SELECT DISTINCT id, type, actor_login, repo_name, created_at, public, org FROM bronze_events
