SELECT array_to_string([concat('^', replace(text, '^', '^^'), '^') FOR text IN fields], '|') AS line
FROM (
    SELECT ['1', 'workspace_id', 'created_by', 'created_on', 'workspace_name', 'matter_number',
        'matter_id', 'client_number', 'client_id', 'team', 'analyst', 'status'] AS fields
    UNION ALL
    SELECT ['2', workspace_id::VARCHAR, created_by, strftime(created_on, '%Y-%m-%d %H:%M:%S'),
        workspace_name, matter_number, matter_id::VARCHAR, client_number, client_id::VARCHAR,
        team, analyst, status]
    FROM (${new_workspaces})
)
