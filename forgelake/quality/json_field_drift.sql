WITH objects AS (
    SELECT line_id, doc,
           CASE WHEN json_type(doc, '$.type') = 'VARCHAR' THEN doc ->> '$.type' END AS event_type,
           date::TIMESTAMP + to_hours(hour) AS hour_start,
           count(*) OVER (PARTITION BY event_type) AS type_lines
    FROM {{json_lines}}
    WHERE json_type(doc) = 'OBJECT'
),
members AS (SELECT line_id, entry.key, entry.value, entry.type FROM objects, json_each(doc) AS entry),
fields AS (
    SELECT line_id, key AS field, type FROM members
    UNION ALL
    SELECT line_id, members.key || '.' || child.key, child.type
    FROM members, json_each(members.value) AS child
    WHERE members.type = 'OBJECT'
)
SELECT event_type, field,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(type)
            ELSE 'number' END AS json_kind,
       count(DISTINCT line_id) AS line_count,
       count(DISTINCT line_id) / max(type_lines) AS share,
       min(hour_start) AS first_hour,
       max(hour_start) AS last_hour
FROM fields JOIN objects USING (line_id)
GROUP BY event_type, field, json_kind
