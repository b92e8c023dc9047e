SELECT event_category, count(*) AS count FROM {{silver_build}} GROUP BY event_category
