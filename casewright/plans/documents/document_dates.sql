SELECT workspace_id, artifact_id, family_key, is_head, best_date
FROM (${family_members})
WHERE processing_file_id IS NOT NULL
