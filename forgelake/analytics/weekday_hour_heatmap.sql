WITH week AS (
    SELECT (cell // 24 + 1)::INTEGER AS day_of_week, (cell % 24)::INTEGER AS hour_of_day FROM range(168) AS t(cell)
)
SELECT day_of_week, hour_of_day,
       count(type) AS total_events,
       count(org) AS org_events,
       count(DISTINCT actor_login) AS unique_actors,
       count(type) / nullif(sum(count(type)) OVER (), 0) AS share
FROM week LEFT JOIN {{timed_events}} USING (day_of_week, hour_of_day)
GROUP BY day_of_week, hour_of_day
