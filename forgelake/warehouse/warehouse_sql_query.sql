SELECT repos.repo_name,
       repos.total_events,
       repos.total_events / (SELECT count(*) FROM {{silver_build}}) AS event_share,
       split_part(repos.repo_name, '/', 1) AS repo_owner,
       owners.total_events AS owner_events
FROM {{top_repos}} AS repos
LEFT JOIN {{top_contributors}} AS owners ON owners.actor_login = split_part(repos.repo_name, '/', 1)
