-- Every reissued record with its parsed time and the hour of its file.
SELECT id, type, actor_login, repo_name, parsed AS created_at, public, org, file_name, time_text,
       time_text IS NOT NULL AND parsed IS NULL AS bad_time,
       file_name[:10] AS date,
       regexp_extract(file_name, '-(\d+)\.json', 1)::INTEGER AS hour
FROM (
    SELECT * EXCLUDE (created_at),
           created_at AS time_text,
           CASE WHEN strftime(try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ'), '%Y-%m-%dT%H:%M:%SZ') = created_at
                THEN try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') END AS parsed
    FROM reissued_events
)
