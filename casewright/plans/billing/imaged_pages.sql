SELECT workspace_id, coalesce(doc_count, 0) AS doc_count, page_count
FROM (${app_workspaces})
LEFT JOIN (FROM (${imaged_by_month}) WHERE billing_month = '2024-06-01') USING (workspace_id)
WHERE app = 'Processing'
