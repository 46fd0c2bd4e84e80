SELECT workspace_id, workspace_name, status, created_on,
    if(close_request = 'delete', DATE '2024-06-30', r.deleted_on) AS registry_deleted_on,
    if(close_request = 'delete', DATE '2024-06-30', l.deleted_on) AS ledger_deleted_on,
    coalesce(close_request = 'delete', false) AS closed
FROM billing_registry AS r
LEFT JOIN (FROM billing_ledger WHERE billing_month = '2024-06-01') AS l USING (workspace_id)
