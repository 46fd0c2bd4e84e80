FROM (${billable_people})
SEMI JOIN billing_registry USING (workspace_id)
