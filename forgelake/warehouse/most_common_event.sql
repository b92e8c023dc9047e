SELECT type, count FROM {{event_distribution}} ORDER BY count DESC, type LIMIT 1
