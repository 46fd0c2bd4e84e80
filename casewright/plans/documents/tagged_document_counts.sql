SELECT c.workspace_id, c.artifact_id AS choice_id, f.artifact_name AS field_name,
    c.artifact_name AS choice_name, count(d.artifact_id) AS doc_count,
    sum(image_count)::BIGINT AS page_count
FROM case_artifacts AS c
LEFT JOIN case_artifacts AS f ON f.workspace_id = c.workspace_id AND f.artifact_id = c.parent_id
LEFT JOIN case_documents AS d
    ON d.workspace_id = c.workspace_id AND list_contains(choice_ids, c.artifact_id)
WHERE c.kind = 'choice'
GROUP BY ALL
