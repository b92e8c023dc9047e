-- Every raw line with its JSON value, if it is one, and the hour of its file.
SELECT line_id, file_name, line,
       CASE WHEN json_valid(line) THEN line::JSON END AS doc,
       file_name[:10] AS date,
       regexp_extract(file_name, '-(\d+)\.json', 1)::INTEGER AS hour
FROM archive_lines
