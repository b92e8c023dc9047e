SELECT date,
       CASE WHEN expired THEN 'expired' ELSE 'kept' END AS status,
       count(*) FILTER (expired) AS deleted_rows,
       count(*) FILTER (NOT expired) AS bronze_rows,
       count(*) FILTER (complete AND NOT expired) AS silver_rows,
       count(DISTINCT (repo_name, type)) FILTER (complete AND expired) AS summary_rows,
       count(*) FILTER (complete AND expired) AS summary_events
FROM (
    SELECT *,
           max(date::DATE) OVER () - date::DATE >= 14 AS expired,
           type || actor_login || repo_name IS NOT NULL AS complete
    FROM bronze_events
)
GROUP BY date, expired
