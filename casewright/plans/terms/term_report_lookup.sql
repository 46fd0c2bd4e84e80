SELECT r.workspace_id, r.artifact_id AS report_id, f.artifact_id AS field_id,
    r.artifact_name AS report_name
FROM case_artifacts AS r
LEFT JOIN case_artifacts AS f
    ON f.kind = 'field' AND f.workspace_id = r.workspace_id AND f.parent_id = r.artifact_id
WHERE r.kind = 'term_report' AND r.artifact_name ILIKE '2024%'
