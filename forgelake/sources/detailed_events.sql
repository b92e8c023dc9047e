-- Every line that is a JSON object, with its payload fields. Wrongly typed values are null.
SELECT line_id, doc,
       CASE WHEN json_type(doc, '$.type') = 'VARCHAR' THEN doc ->> '$.type' END AS type,
       CASE WHEN json_type(doc, '$.actor.login') = 'VARCHAR' THEN doc ->> '$.actor.login' END AS actor_login,
       CASE WHEN json_type(doc, '$.repo.name') = 'VARCHAR' THEN doc ->> '$.repo.name' END AS repo_name,
       CASE WHEN json_type(doc, '$.payload.action') = 'VARCHAR' THEN doc ->> '$.payload.action' END AS action,
       CASE WHEN json_type(doc, '$.payload.ref') = 'VARCHAR' THEN doc ->> '$.payload.ref' END AS ref,
       CASE WHEN json_type(doc, '$.repo.id') LIKE '%BIGINT'
            THEN try_cast(doc ->> '$.repo.id' AS BIGINT) END AS repo_id,
       CASE WHEN json_type(doc, '$.payload.number') LIKE '%BIGINT'
            THEN try_cast(doc ->> '$.payload.number' AS BIGINT) END AS number,
       CASE WHEN json_type(doc, '$.payload.pull_request.number') LIKE '%BIGINT'
            THEN try_cast(doc ->> '$.payload.pull_request.number' AS BIGINT) END AS pull_request_number,
       CASE WHEN json_type(doc, '$.payload.issue.number') LIKE '%BIGINT'
            THEN try_cast(doc ->> '$.payload.issue.number' AS BIGINT) END AS issue_number,
       CASE WHEN json_type(doc, '$.payload.forkee.id') LIKE '%BIGINT'
            THEN try_cast(doc ->> '$.payload.forkee.id' AS BIGINT) END AS fork_id,
       CASE WHEN json_type(doc, '$.payload.pull_request.merged') = 'BOOLEAN'
            THEN (doc ->> '$.payload.pull_request.merged') = 'true' END AS merged,
       doc ->> '$.created_at' AS time_text,
       CASE WHEN strftime(try_strptime(time_text, '%Y-%m-%dT%H:%M:%SZ'), '%Y-%m-%dT%H:%M:%SZ') = time_text
            THEN try_strptime(time_text, '%Y-%m-%dT%H:%M:%SZ') END AS created_at
FROM {{json_lines}}
WHERE json_type(doc) = 'OBJECT'
