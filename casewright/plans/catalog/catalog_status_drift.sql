WITH statuses AS (
    SELECT w.object_id, w.workspace_id, nullif(w.status_code_id, 0) AS code_id,
        code.object_name AS current_status, d.status AS source_status
    FROM catalog_objects AS w
    LEFT JOIN catalog_objects AS code
        ON code.kind = 'code' AND code.object_id = nullif(w.status_code_id, 0)
    LEFT JOIN workspace_directory AS d ON d.workspace_id = w.workspace_id
    WHERE w.kind = 'workspace'
)
SELECT *, coalesce((
    SELECT min(code.object_id)
    FROM catalog_objects AS code
    WHERE kind = 'code' AND lower(rtrim(object_type)) = 'workspaces'
        AND lower(rtrim(code_type)) = 'casestatus'
        AND lower(rtrim(object_name)) = lower(rtrim(coalesce(source_status, 'Deleted')))
), code_id) AS target_code_id
FROM statuses
WHERE (lower(rtrim(current_status)) = lower(rtrim(source_status))
    OR lower(rtrim(current_status)) = 'deleted' AND source_status IS NULL) IS NOT TRUE
