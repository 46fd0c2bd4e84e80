SELECT workspace_id,
    CASE
        WHEN r.workspace_id IS NULL THEN 'unregistered'
        WHEN deleted_on < '2024-06-01' THEN 'closed'
        WHEN lower(rtrim(status)) = 'deleted' THEN 'marked_deleted'
    END AS reason,
    peak_gb, audit_count, active_users
FROM (
    SELECT workspace_id, max(size_gb) AS peak_gb, count(DISTINCT audit_id) AS audit_count,
        count(DISTINCT user_id) AS active_users
    FROM (FROM (${samples_in_gib}) UNION ALL BY NAME FROM audit_records)
    WHERE date_trunc('month', ts) = '2024-06-01'
    GROUP BY ALL
)
LEFT JOIN billing_registry AS r USING (workspace_id)
WHERE reason IS NOT NULL
