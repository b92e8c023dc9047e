SELECT * FROM {{event_distribution}} ORDER BY count DESC, type
