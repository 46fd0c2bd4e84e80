FROM billing_ledger
FULL JOIN (SELECT workspace_id, DATE '2024-06-01' AS billing_month FROM billing_registry)
    USING (workspace_id, billing_month)
