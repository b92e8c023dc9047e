SELECT type, event_category, count(*) AS count
FROM {{silver_build}}
GROUP BY type, event_category
ORDER BY count DESC, type
