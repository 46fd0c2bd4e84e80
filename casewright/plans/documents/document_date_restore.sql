SELECT workspace_id, artifact_id, if(in_scope, 'r1', NULL) AS run_id, d.primary_at, d.sort_at,
    d.primary_at IS DISTINCT FROM filled.primary_at AS primary_undone,
    d.sort_at IS DISTINCT FROM filled.sort_at AS sort_undone
FROM case_documents AS d
JOIN (${document_date_fill}) AS filled USING (workspace_id, artifact_id)
