SELECT workspace_id, production_id, family_key, count(*) FILTER (is_parent) AS parent_count,
    count(*) FILTER (NOT is_parent) AS attachment_count,
    string_agg(begin_bates, ';' ORDER BY lower(begin_bates), begin_bates) FILTER (NOT is_parent)
        AS children
FROM (${produced_documents})
WHERE family_key IS NOT NULL
GROUP BY ALL
