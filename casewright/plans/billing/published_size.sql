SELECT workspace_id, coalesce(source_count, 0) AS source_count, published_gb
FROM (${app_workspaces})
LEFT JOIN (FROM (${published_by_month}) WHERE billing_month = '2024-06-01') USING (workspace_id)
WHERE app = 'Processing'
