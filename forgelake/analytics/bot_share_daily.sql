WITH events AS (
    SELECT *,
           ends_with(actor_login, '[bot]') AS is_bot,
           count(*) OVER (PARTITION BY date, event_category, actor_login) AS actor_events
    FROM {{silver_build}}
)
SELECT date, event_category,
       count(*) AS total_events,
       count(*) FILTER (is_bot) AS bot_events,
       count(DISTINCT actor_login) FILTER (is_bot) AS bot_accounts,
       count(*) FILTER (is_bot) / count(*) AS bot_share,
       first(actor_login ORDER BY actor_events DESC, actor_login) FILTER (NOT is_bot) AS top_other_actor
FROM events
GROUP BY date, event_category
