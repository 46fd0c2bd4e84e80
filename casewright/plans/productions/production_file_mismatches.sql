SELECT workspace_id, file_id, production_id,
    CASE
        WHEN production_id IS NULL THEN if(file_type = 3, 'unlisted_file', NULL)
        WHEN f.file_id IS NULL THEN 'missing_file'
        WHEN (f.doc_id = p.doc_id) IS NOT TRUE THEN 'wrong_document'
        WHEN file_type IS DISTINCT FROM 3 THEN 'wrong_type'
        WHEN named_production_id IS NULL THEN 'unreadable_details'
        WHEN named_production_id <> production_id THEN 'other_production'
    END AS problem,
    named_production_id
FROM (${described_files}) AS f
FULL JOIN production_files AS p USING (workspace_id, file_id)
WHERE problem IS NOT NULL
