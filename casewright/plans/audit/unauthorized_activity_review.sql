WITH records AS (
    SELECT DISTINCT workspace_id, audit_id, user_id, artifact_id, action_code, ts
    FROM audit_records
    SEMI JOIN workspace_directory USING (workspace_id)
    WHERE user_id IS NOT NULL AND ts >= '2024-06-01' AND ts < '2024-07-01'
),
grants AS (
    SELECT DISTINCT workspace_id, user_id, true AS granted
    FROM (SELECT workspace_id, unnest(group_ids) AS group_id FROM workspace_directory)
    JOIN (SELECT user_id, unnest(memberships, recursive := true) FROM platform_users)
        USING (group_id)
)
SELECT workspace_id, user_id,
    CASE
        WHEN u.user_id IS NULL THEN 'unknown_user'
        WHEN enabled IS NOT TRUE THEN 'disabled'
        WHEN granted IS NULL THEN 'no_group'
    END AS reason,
    count(*) AS record_count, count(*) FILTER (action_code IN (3, 4)) AS edit_count,
    count(DISTINCT d.artifact_id) AS doc_count, min(ts) AS first_ts, max(ts) AS last_ts
FROM records
LEFT JOIN platform_users AS u USING (user_id)
LEFT JOIN grants USING (workspace_id, user_id)
LEFT JOIN case_documents AS d USING (workspace_id, artifact_id)
WHERE reason IS NOT NULL
GROUP BY ALL
