WITH RECURSIVE parents AS (
    SELECT child.workspace_id, child.artifact_id, min(parent.artifact_id) AS parent_id
    FROM case_documents AS child
    JOIN case_documents AS parent ON parent.workspace_id = child.workspace_id
        AND lower(rtrim(parent.control_number)) = lower(rtrim(child.family_group))
    WHERE rtrim(child.family_group) <> ''
        AND lower(rtrim(child.family_group)) IS DISTINCT FROM lower(rtrim(child.control_number))
    GROUP BY ALL
),
descent AS (
    SELECT workspace_id, artifact_id, artifact_id AS root_id, 0::BIGINT AS nesting_depth
    FROM case_documents
    ANTI JOIN parents USING (workspace_id, artifact_id)
    UNION ALL
    SELECT p.workspace_id, p.artifact_id, root_id, nesting_depth + 1
    FROM descent AS d
    JOIN parents AS p ON p.workspace_id = d.workspace_id AND p.parent_id = d.artifact_id
)
SELECT workspace_id, artifact_id, root_id, nesting_depth, root_id IS NULL AS cyclic
FROM case_documents
LEFT JOIN descent USING (workspace_id, artifact_id)
