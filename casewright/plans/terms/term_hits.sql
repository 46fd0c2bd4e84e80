SELECT l.workspace_id, report_id, term_id, doc_id, artifact_name AS term, control_number,
    begin_bates
FROM term_links AS l
JOIN case_artifacts AS t ON t.workspace_id = l.workspace_id AND t.artifact_id = term_id
JOIN case_documents AS d ON d.workspace_id = l.workspace_id AND d.artifact_id = doc_id
