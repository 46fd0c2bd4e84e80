SELECT object_id, w.workspace_id,
    coalesce(changes['object_name'], object_name) AS object_name,
    coalesce(changes['created_by'], created_by) AS created_by,
    coalesce(changes['created_on']::TIMESTAMP, created_on) AS created_on,
    coalesce(changes['team'], team) AS team,
    coalesce(changes['analyst'], analyst) AS analyst,
    coalesce(target_code_id, status_code_id) AS status_code_id
FROM catalog_objects AS w
LEFT JOIN (
    SELECT object_id, map_from_entries(list((attribute_name, new_value))) AS changes
    FROM (${catalog_attribute_changes})
    GROUP BY ALL
) USING (object_id)
LEFT JOIN (${catalog_status_drift}) USING (object_id)
WHERE kind = 'workspace'
