SELECT DISTINCT workspace_id, d.artifact_id, control_number
FROM case_documents AS d
JOIN case_artifacts AS c USING (workspace_id)
WHERE kind = 'choice' AND lower(rtrim(artifact_name)) = 'replace images'
    AND list_contains(choice_ids, c.artifact_id)
