SELECT id, type, actor_login, repo_name, created_at, public, org, date, hour
FROM {{typed_reissues}}
WHERE NOT bad_time
