SELECT count(org) AS org_events, count(*) AS total_events, count(org) / nullif(count(*), 0) AS org_share
FROM {{silver_build}}
