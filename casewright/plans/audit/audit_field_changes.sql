SELECT workspace_id, audit_id, artifact_id, control_number, user_id, ts, node_number, field_id,
    field_name, set_choice, unset_choice
FROM audit_records
JOIN case_documents USING (workspace_id, artifact_id)
LEFT JOIN (${audit_nodes}) USING (details)
