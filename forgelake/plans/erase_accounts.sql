SELECT date, hour,
       bool_or(erased) AS rewritten,
       count(*) FILTER (erased) AS erased_rows,
       count(*) FILTER (NOT erased) AS bronze_rows,
       count(type || actor_login || repo_name) FILTER (NOT erased) AS silver_rows,
       count(DISTINCT actor_login) FILTER (NOT erased) AS unique_actors
FROM (
    SELECT *, EXISTS (SELECT 1 FROM erasure_requests r WHERE r.actor_login = e.actor_login) AS erased
    FROM bronze_events e
)
GROUP BY date, hour
