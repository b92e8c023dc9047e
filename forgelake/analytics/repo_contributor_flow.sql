WITH active AS (
    SELECT DISTINCT repo_name, actor_login, date_trunc('week', date::DATE)::DATE AS week
    FROM {{silver_build}}
    WHERE type IN ('PushEvent', 'PullRequestEvent') AND NOT ends_with(actor_login, '[bot]')
),
this_week AS (SELECT *, week = min(week) OVER (PARTITION BY repo_name, actor_login) AS is_first FROM active),
week_before AS (SELECT repo_name, actor_login, week + 7 AS week, true AS was_active FROM active)
SELECT repo_name, week,
       count(*) FILTER (is_first) AS new_contributors,
       count(*) FILTER (NOT is_first AND was_active) AS retained_contributors,
       count(*) FILTER (NOT is_first AND was_active IS NULL) AS returning_contributors,
       count(*) FILTER (is_first IS NULL) AS lost_contributors
FROM this_week FULL JOIN week_before USING (repo_name, actor_login, week)
WHERE week <= (SELECT max(date) FROM bronze_events)::DATE
GROUP BY repo_name, week
