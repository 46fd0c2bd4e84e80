WITH choices AS (
    SELECT workspace_id, artifact_id, artifact_name FROM case_artifacts WHERE kind = 'choice'
)
SELECT workspace_id, audit_id, user_id, ts, control_number, field_name, set_name, unset_name
FROM audit_records
JOIN case_documents USING (workspace_id, artifact_id)
LEFT JOIN (${audit_nodes}) USING (details)
LEFT JOIN choices AS s(workspace_id, set_choice_id, set_name) USING (workspace_id, set_choice_id)
LEFT JOIN choices AS u(workspace_id, unset_choice_id, unset_name)
    USING (workspace_id, unset_choice_id)
