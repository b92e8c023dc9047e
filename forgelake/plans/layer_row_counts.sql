SELECT 'bronze' AS layer, 'events' AS table_name, count(*) AS row_count, count(*) AS event_count
FROM bronze_events
UNION ALL
SELECT 'silver', 'events', count(*), count(*) FROM {{silver_build}}
UNION ALL
SELECT 'gold', 'top_repos', count(*), coalesce(sum(total_events), 0)::BIGINT FROM {{top_repos}}
UNION ALL
SELECT 'gold', 'event_distribution', count(*), coalesce(sum(count), 0)::BIGINT FROM {{event_distribution}}
UNION ALL
SELECT 'gold', 'hourly_activity', count(*), coalesce(sum(total_events), 0)::BIGINT FROM {{hourly_activity}}
UNION ALL
SELECT 'gold', 'top_contributors', count(*), coalesce(sum(total_events), 0)::BIGINT FROM {{top_contributors}}
UNION ALL
SELECT 'gold', 'org_summary', count(*), coalesce(sum(total_events), 0)::BIGINT FROM {{org_summary}}
