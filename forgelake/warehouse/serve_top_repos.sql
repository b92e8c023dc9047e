SELECT * FROM {{top_repos}} ORDER BY total_events DESC, repo_name LIMIT 10
