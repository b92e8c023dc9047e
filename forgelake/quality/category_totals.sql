SELECT event_category, count AS gold_count, count AS silver_count, count / sum(count) OVER () AS share
FROM {{category_counts}}
