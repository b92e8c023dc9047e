SELECT file_name,
       count(*) AS row_count,
       count(*) FILTER (time_text IS NULL) AS null_times,
       count(*) FILTER (bad_time) AS bad_times,
       NOT bool_or(bad_time) AS accepted,
       min(time_text) FILTER (bad_time) AS first_bad,
       min(created_at) AS earliest,
       max(created_at) AS latest
FROM {{typed_reissues}}
GROUP BY file_name
