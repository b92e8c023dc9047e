WITH pushers AS (
    SELECT repo_name, actor_login,
           count(*) AS own,
           sum(count(*)) OVER (PARTITION BY repo_name) AS total,
           sum(count(*)) OVER busiest AS running,
           row_number() OVER busiest AS place
    FROM {{silver_build}}
    WHERE type = 'PushEvent' AND NOT ends_with(actor_login, '[bot]')
    GROUP BY repo_name, actor_login
    WINDOW busiest AS (PARTITION BY repo_name ORDER BY count(*) DESC, actor_login)
)
SELECT repo_name,
       sum(own)::BIGINT AS pushes,
       count(*) AS pushers,
       arg_min(actor_login, place) AS top_pusher,
       max(own) / sum(own) AS top_share,
       min(place) FILTER (2 * running > total) AS bus_factor
FROM pushers
GROUP BY repo_name
