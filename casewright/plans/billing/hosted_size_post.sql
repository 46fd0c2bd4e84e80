SELECT workspace_id, metered.hosted_gb, posted.hosted_gb AS old_hosted_gb, posted.archive_gb
FROM (SELECT DISTINCT workspace_id, DATE '2024-06-01' AS billing_month FROM billing_ledger)
LEFT JOIN billing_ledger AS posted USING (workspace_id, billing_month)
LEFT JOIN (${hosted_by_month}) AS metered USING (workspace_id, billing_month)
