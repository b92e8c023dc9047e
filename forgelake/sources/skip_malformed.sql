SELECT file_name,
       count(*) FILTER (problem IS NULL) AS events,
       count(problem) AS skipped_lines,
       count(*) FILTER (problem IS NULL AND bad_time) AS bad_times
FROM {{parsed_lines}}
GROUP BY file_name
