WITH paired AS (
    SELECT r, d, d.workspace_id IS NULL AS vanished,
        lower(rtrim(r.matter_number)) <> lower(rtrim(d.matter_number)) AS moved
    FROM billing_registry AS r
    LEFT JOIN workspace_directory AS d ON r.workspace_id = d.workspace_id
)
SELECT r.workspace_id AS workspace_id,
    if(lower(rtrim(r.workspace_name)) <> lower(rtrim(d.workspace_name)),
        d.workspace_name, r.workspace_name) AS workspace_name,
    if(moved, d.client_number, r.client_number) AS client_number,
    if(moved, d.client_name, r.client_name) AS client_name,
    if(moved, d.matter_number, r.matter_number) AS matter_number,
    if(moved, d.matter_name, r.matter_name) AS matter_name,
    CASE
        WHEN lower(rtrim(r.status)) <> lower(rtrim(d.status)) THEN d.status
        WHEN vanished AND lower(rtrim(r.status)) <> 'deleted' THEN 'Deleted'
        ELSE r.status
    END AS status,
    r.created_on AS created_on,
    r.deleted_on AS deleted_on
FROM paired
UNION ALL
SELECT workspace_id, workspace_name, client_number, client_name, matter_number, matter_name,
    status, created_on, NULL
FROM workspace_directory
WHERE workspace_id NOT IN (SELECT workspace_id FROM billing_registry)
    AND lower(rtrim(matter_number)) NOT IN ('template', 'internal')
    AND lower(rtrim(status)) <> 'processing only'
