SELECT date, hour,
       count(*) AS bronze_rows,
       count(*) - count(type) AS null_type,
       count(*) - count(actor_login) AS null_actor,
       count(*) - count(repo_name) AS null_repo,
       count(*) - count(type || actor_login || repo_name) AS dropped_rows,
       count(type || actor_login || repo_name) AS silver_rows
FROM bronze_events
GROUP BY date, hour
