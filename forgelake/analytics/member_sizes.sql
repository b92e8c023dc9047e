-- The number of events of every account, repository and organization.
SELECT 'actor' AS dimension, actor_login AS name, count(*) AS size FROM {{silver_build}} GROUP BY name
UNION ALL
SELECT 'repo', repo_name, count(*) FROM {{silver_build}} GROUP BY repo_name
UNION ALL
SELECT 'org', org, count(*) FROM {{silver_build}} WHERE is_org_event GROUP BY org
