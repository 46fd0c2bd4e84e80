FROM (${rosters})
SEMI JOIN billing_registry USING (workspace_id)
