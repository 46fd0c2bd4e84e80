SELECT workspace_id, user_id, email, max(ts) FILTER (ts < '2024-06-01') AS last_active_at
FROM (${billable_accounts})
SEMI JOIN billing_registry USING (workspace_id)
LEFT JOIN audit_records USING (workspace_id, user_id)
GROUP BY ALL
HAVING count(*) FILTER (date_trunc('month', ts) = '2024-06-01') = 0
