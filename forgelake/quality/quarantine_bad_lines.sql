SELECT line_id, file_name,
       CASE WHEN problem IS NOT NULL THEN problem WHEN bad_time THEN 'bad_time' ELSE 'incomplete' END AS reason,
       line
FROM {{parsed_lines}}
WHERE problem IS NOT NULL OR bad_time OR type IS NULL OR actor_login IS NULL OR repo_name IS NULL
