WITH counted(workspace_id, item_name, total, different) AS (
    SELECT workspace_id, 'case_artifacts', count(*), count(DISTINCT item)
    FROM case_artifacts AS item GROUP BY workspace_id
    UNION ALL
    SELECT workspace_id, 'case_documents', count(*), count(DISTINCT item)
    FROM case_documents AS item GROUP BY workspace_id
    UNION ALL
    SELECT workspace_id, 'case_files', count(*), count(DISTINCT item)
    FROM case_files AS item GROUP BY workspace_id
    UNION ALL
    SELECT workspace_id, 'production_files', count(*), count(DISTINCT item)
    FROM production_files AS item GROUP BY workspace_id
    UNION ALL
    SELECT workspace_id, 'term_links', count(*), count(DISTINCT item)
    FROM term_links AS item GROUP BY workspace_id
    UNION ALL
    SELECT workspace_id, 'audit_records', count(*), count(DISTINCT item)
    FROM audit_records AS item GROUP BY workspace_id
    UNION ALL
    SELECT workspace_id, 'search_term_report', count(*), count(DISTINCT item)
    FROM (${search_term_report}) AS item GROUP BY workspace_id
    UNION ALL
    SELECT workspace_id, 'custodians_per_document', count(*), count(DISTINCT item)
    FROM (${custodians_per_document}) AS item GROUP BY workspace_id
    UNION ALL
    SELECT workspace_id, 'audit_choice_history', count(*), count(DISTINCT item)
    FROM (${audit_choice_history}) AS item GROUP BY workspace_id
)
SELECT workspace_id, item_name, coalesce(total, 0) AS row_count,
    coalesce(different, 0) AS distinct_count
FROM (
    SELECT workspace_id, unnest([
        'case_artifacts', 'case_documents', 'case_files', 'production_files', 'term_links',
        'audit_records', 'search_term_report', 'custodians_per_document', 'audit_choice_history'
    ]) AS item_name
    FROM billing_registry
    WHERE close_request = 'archive'
)
LEFT JOIN counted USING (workspace_id, item_name)
