-- What each day holds, however many files it is stored in.
SELECT date,
       count(*) AS row_count,
       count(DISTINCT hour) AS hours,
       count(DISTINCT id) AS distinct_ids,
       min(created_at) AS earliest,
       max(created_at) AS latest
FROM bronze_events
GROUP BY date
