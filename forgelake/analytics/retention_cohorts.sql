WITH visits AS (
    SELECT *, min(week) OVER (PARTITION BY actor_login) AS cohort_week
    FROM (SELECT DISTINCT actor_login, date_trunc('week', date::DATE)::DATE AS week FROM {{silver_build}})
),
cohorts AS (SELECT cohort_week, count(DISTINCT actor_login) AS cohort_size FROM visits GROUP BY cohort_week),
grid AS (
    SELECT *, unnest(generate_series(0, ((SELECT max(week) FROM visits) - cohort_week) // 7))::INTEGER AS weeks_later
    FROM cohorts
)
SELECT grid.cohort_week, weeks_later, cohort_size,
       count(actor_login) AS active_actors,
       count(actor_login) / cohort_size AS retention
FROM grid LEFT JOIN visits ON visits.cohort_week = grid.cohort_week AND week = grid.cohort_week + 7 * weeks_later
GROUP BY grid.cohort_week, weeks_later, cohort_size
