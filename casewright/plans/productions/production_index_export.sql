SELECT workspace_id, production_id, artifact_id, begin_bates, page_count,
    if(is_parent, NULL, begin_attach) AS parent_bates,
    if(is_parent, attachment_count, 0) AS attachment_count,
    coalesce(primary_at, sent_at, received_at, modified_at, created_at) AS doc_date,
    (
        SELECT string_agg(entry.full_name, '; ' ORDER BY lower(entry.full_name), entry.full_name)
        FROM (SELECT unnest(custodians) AS entry)
    ) AS custodian_list
FROM (${produced_documents})
LEFT JOIN (${production_families}) USING (workspace_id, production_id, family_key)
