WITH scoped AS (
    SELECT workspace_id, artifact_id, is_parent, children
    FROM (${produced_documents})
    JOIN (
        SELECT workspace_id, max(production_id) AS production_id FROM production_files GROUP BY ALL
    ) USING (workspace_id, production_id)
    LEFT JOIN (${production_families}) USING (workspace_id, production_id, family_key)
)
SELECT workspace_id, artifact_id, is_parent IS NOT NULL AS in_scope,
    CASE WHEN NOT in_scope THEN parent_bates
        WHEN NOT is_parent AND children IS NOT NULL THEN begin_attach END AS parent_bates,
    CASE WHEN NOT in_scope THEN child_bates WHEN is_parent THEN children END AS child_bates
FROM case_documents
LEFT JOIN scoped USING (workspace_id, artifact_id)
