SELECT DISTINCT file_name, hour_start
FROM {{requested_hours}}
WHERE file_name NOT IN (SELECT file_name FROM landed_files)
