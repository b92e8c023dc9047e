SELECT * FROM {{hourly_activity}} ORDER BY hour_of_day NULLS LAST
