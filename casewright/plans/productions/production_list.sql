SELECT workspace_id, artifact_id AS production_id, artifact_name AS production_name,
    row_number() OVER (
        PARTITION BY workspace_id ORDER BY lower(rtrim(artifact_name)) NULLS FIRST, artifact_id
    ) AS sort_position,
    coalesce(docs, 0) AS doc_count, coalesce(pages, 0) AS page_count
FROM case_artifacts
LEFT JOIN (
    SELECT workspace_id, production_id AS artifact_id, count(DISTINCT doc_id) AS docs,
        count(*) AS pages
    FROM production_files
    GROUP BY ALL
) USING (workspace_id, artifact_id)
WHERE kind = 'production'
