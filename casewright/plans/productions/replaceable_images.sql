SELECT f.*, production_id, bates,
    lower(regexp_extract(file_name, '\.[^.]*\z')) AS extension,
    concat('/replacement/', workspace_id, '/', production_id, '/', bates, extension) AS new_location
FROM (${described_files}) AS f
JOIN production_files USING (workspace_id, file_id, doc_id)
SEMI JOIN (${tagged_documents}) AS tagged(workspace_id, doc_id) USING (workspace_id, doc_id)
WHERE file_type = 3 AND named_production_id = production_id
