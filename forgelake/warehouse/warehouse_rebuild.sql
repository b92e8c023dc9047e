SELECT table_name, 'loaded' AS status, row_count, event_count
FROM {{layer_row_counts}}
WHERE layer = 'gold' AND table_name <> 'org_summary'
UNION ALL
SELECT 'org_summary', 'skipped', count(DISTINCT is_org_event), count(*)
FROM {{silver_build}}
WHERE date < (SELECT max(date) FROM bronze_events)
