SELECT *, lower(rtrim(begin_attach)) AS family_key,
    coalesce(lower(rtrim(begin_bates)) = family_key, false) AS is_parent
FROM (
    SELECT workspace_id, production_id, doc_id AS artifact_id, count(*) AS page_count
    FROM production_files
    GROUP BY ALL
)
JOIN case_documents USING (workspace_id, artifact_id)
