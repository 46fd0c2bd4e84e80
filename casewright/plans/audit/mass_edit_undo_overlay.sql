SELECT workspace_id, artifact_id, field_id, user_id, ts, set_choice_id AS remove_choice_id,
    unset_choice_id AS restore_choice_id
FROM (${last_field_changes})
SEMI JOIN case_documents USING (workspace_id, artifact_id)
WHERE action_code = 4 AND date_trunc('month', ts) = '2024-06-01'
