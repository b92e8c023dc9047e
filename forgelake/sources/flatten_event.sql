SELECT file_name, id, type, actor_login, repo_name, time_text AS created_at, public, org
FROM {{parsed_lines}}
WHERE problem IS NULL
