WITH missing AS (
    SELECT hour_start,
           hour_start - to_hours(row_number() OVER (ORDER BY hour_start)) AS run,
           strftime(hour_start, '%Y-%m-%d-%-H.json.gz') IN (SELECT file_name FROM landed_files) AS landed
    FROM {{hourly_volume}}
    WHERE events = 0
)
SELECT min(hour_start) AS first_hour,
       max(hour_start) AS last_hour,
       count(*) AS missing_hours,
       count(*) FILTER (landed) AS landed_hours
FROM missing
GROUP BY run
