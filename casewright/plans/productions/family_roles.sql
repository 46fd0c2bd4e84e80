SELECT workspace_id, production_id, artifact_id, begin_bates, family_key, is_parent
FROM (${produced_documents})
