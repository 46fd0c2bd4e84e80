SELECT workspace_id, workspace_name,
    if(closed AND lower(rtrim(status)) <> 'deleted', 'Deleted', status) AS status,
    created_on,
    if(closed, DATE '2024-06-30', r.deleted_on) AS registry_deleted_on,
    hosted_gb,
    if(closed, coalesce(archive_gb, hosted_gb), archive_gb) AS archive_gb,
    if(closed, DATE '2024-06-30', l.deleted_on) AS ledger_deleted_on,
    closed
FROM (SELECT *, coalesce(close_request = 'archive', false) AS closed FROM billing_registry) AS r
LEFT JOIN (FROM billing_ledger WHERE billing_month = '2024-06-01') AS l USING (workspace_id)
