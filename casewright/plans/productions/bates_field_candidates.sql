SELECT workspace_id, field_id, field_role, display_name, column_name
FROM (
    SELECT workspace_id, artifact_id AS field_id, artifact_name AS display_name, column_name,
        unnest(['begin', 'end', 'attachment_begin', 'attachment_end', 'parent', 'child'])
            AS field_role,
        unnest([
            'beginbates' IN name AND 'attachment' NOT IN name,
            'endbates' IN name AND 'attachment' NOT IN name,
            'beginbates' IN name AND 'attachment' IN name,
            'endbates' IN name AND 'attachment' IN name,
            'production' IN name AND 'parent' IN name AND 'bates' IN name,
            'production' IN name AND 'child' IN name AND 'bates' IN name
        ]) AS fits
    FROM (SELECT *, lower(column_name) AS name FROM case_artifacts)
    WHERE kind = 'field' AND category_id = 0 AND object_type_id = 10
)
WHERE fits
