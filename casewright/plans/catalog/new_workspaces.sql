SELECT d.workspace_id, d.created_by, d.created_on, workspace_name, matter_number,
    m.object_id AS matter_id, client_number, c.object_id AS client_id, keywords AS team,
    notes AS analyst, status
FROM workspace_directory AS d
ANTI JOIN catalog_objects AS w ON w.kind = 'workspace' AND w.workspace_id = d.workspace_id
LEFT JOIN catalog_objects AS m
    ON m.kind = 'matter' AND lower(rtrim(m.ref_number)) = lower(rtrim(matter_number))
LEFT JOIN catalog_objects AS c
    ON c.kind = 'client' AND lower(rtrim(c.ref_number)) = lower(rtrim(client_number))
WHERE lower(rtrim(matter_number)) NOT IN ('template', 'internal')
    AND lower(rtrim(status)) <> 'processing only'
