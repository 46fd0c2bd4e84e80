SELECT workspace_id, artifact_id, field_id, ts AS changed_at, user_id AS changed_by, set_choice_id,
    unset_choice_id
FROM (${last_field_changes})
