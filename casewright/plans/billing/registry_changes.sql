FROM (
    SELECT workspace_id,
        unnest(['workspace_name', 'client_number', 'client_name', 'matter_number', 'matter_name',
            'status']) AS column_name,
        unnest([r.workspace_name, r.client_number, r.client_name, r.matter_number, r.matter_name,
            r.status]) AS old_value,
        unnest([s.workspace_name, s.client_number, s.client_name, s.matter_number, s.matter_name,
            s.status]) AS new_value
    FROM billing_registry AS r
    JOIN (${registry_sync}) AS s USING (workspace_id)
)
WHERE old_value IS DISTINCT FROM new_value
