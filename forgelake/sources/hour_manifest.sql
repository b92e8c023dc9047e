SELECT strftime(hour_start, '%Y-%m-%d') AS date,
       hour(hour_start)::INTEGER AS hour,
       file_name,
       'https://archive.example/' || file_name AS url,
       count(*) AS request_count
FROM {{requested_hours}}
GROUP BY hour_start, file_name
