WITH ranked AS (SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY size DESC) AS place FROM {{member_sizes}})
SELECT dimension,
       count(*) AS members,
       sum(size)::BIGINT AS total_events,
       median(size) AS median_events,
       sum(size) FILTER (place <= 100) / sum(size) AS top_100_share,
       ((count(*) + 1) * sum(size) - 2 * sum(place * size)) / (count(*) * sum(size)) AS gini
FROM ranked
GROUP BY dimension
