-- Every raw line with its event fields, or the problem that keeps it from being an event.
SELECT line_id, file_name, line, date, hour,
       CASE
           WHEN regexp_full_match(line, '[ \t]*') THEN 'blank'
           WHEN doc IS NULL THEN 'not_json'
           WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
           WHEN json_type(doc, '$.actor') NOT IN ('OBJECT', 'NULL')
             OR json_type(doc, '$.repo') NOT IN ('OBJECT', 'NULL')
             OR json_type(doc, '$.org') NOT IN ('OBJECT', 'NULL')
             OR json_type(doc, '$.public') NOT IN ('BOOLEAN', 'NULL') THEN 'wrong_shape'
       END AS problem,
       doc ->> '$.id' AS id,
       doc ->> '$.type' AS type,
       doc ->> '$.actor.login' AS actor_login,
       doc ->> '$.repo.name' AS repo_name,
       doc ->> '$.created_at' AS time_text,
       CASE WHEN strftime(try_strptime(time_text, '%Y-%m-%dT%H:%M:%SZ'), '%Y-%m-%dT%H:%M:%SZ') = time_text
            THEN try_strptime(time_text, '%Y-%m-%dT%H:%M:%SZ') END AS created_at,
       time_text IS NOT NULL AND created_at IS NULL AS bad_time,
       CASE WHEN json_type(doc, '$.public') IS NULL THEN true ELSE (doc ->> '$.public') = 'true' END AS public,
       doc ->> '$.org.login' AS org
FROM {{json_lines}}
