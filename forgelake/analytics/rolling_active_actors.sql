WITH visits AS (
    SELECT actor_login, date, min(date) OVER (PARTITION BY actor_login) AS first_date
    FROM {{silver_build}}
    GROUP BY actor_login, date
)
SELECT days.date,
       count(*) FILTER (visits.date = days.date) AS active_1d,
       count(DISTINCT actor_login) FILTER (visits.date::DATE > days.date::DATE - 7) AS active_7d,
       count(DISTINCT actor_login) AS active_28d,
       count(*) FILTER (first_date = days.date) AS new_actors
FROM (SELECT DISTINCT date FROM visits) AS days
JOIN visits ON visits.date::DATE BETWEEN days.date::DATE - 27 AND days.date::DATE
GROUP BY days.date
