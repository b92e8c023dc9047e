SELECT type, count(*) AS count FROM bronze_events GROUP BY type
