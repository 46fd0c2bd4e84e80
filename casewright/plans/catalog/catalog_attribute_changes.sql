FROM (
    SELECT object_id,
        unnest(['object_name', 'created_by', 'created_on', 'team', 'analyst']) AS attribute_name,
        workspace_id,
        unnest([object_name, w.created_by, strftime(w.created_on, '%Y-%m-%d %H:%M:%S.%f'),
            team, analyst]) AS old_value,
        unnest([workspace_name, d.created_by, strftime(d.created_on, '%Y-%m-%d %H:%M:%S.%f'),
            keywords, notes]) AS new_value
    FROM catalog_objects AS w
    JOIN workspace_directory AS d USING (workspace_id)
    WHERE kind = 'workspace'
)
WHERE lower(rtrim(old_value)) <> lower(rtrim(new_value))
    OR attribute_name IN ('team', 'analyst') AND old_value IS NULL AND rtrim(new_value) <> ''
