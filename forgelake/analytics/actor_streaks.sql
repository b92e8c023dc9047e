WITH days AS (
    SELECT *, day - (row_number() OVER (PARTITION BY actor_login ORDER BY day))::INTEGER AS streak
    FROM (SELECT DISTINCT actor_login, created_at::DATE AS day FROM {{timed_events}})
),
streaks AS (
    SELECT actor_login, min(day) AS first_day, count(*) AS length,
           bool_or(day = (SELECT max(date) FROM bronze_events)::DATE) AS is_current
    FROM days
    GROUP BY actor_login, streak
)
SELECT actor_login,
       sum(length)::BIGINT AS active_days,
       max(length) AS longest_streak,
       first(first_day ORDER BY length DESC, first_day) AS longest_start,
       coalesce(max(length) FILTER (is_current), 0) AS current_streak
FROM streaks
GROUP BY actor_login
