SELECT workspace_id, billing_month, count(*) AS doc_count, sum(image_count)::BIGINT AS page_count,
    (sum(image_count) FILTER (known_at < '2024-07-02'))::BIGINT AS page_count_at_close
FROM (
    SELECT workspace_id, artifact_id, date_trunc('month', ts)::DATE AS billing_month,
        min(loaded_at) AS known_at
    FROM audit_records
    WHERE action_code = 13
    GROUP BY ALL
)
JOIN case_documents USING (workspace_id, artifact_id)
JOIN (${app_workspaces}) USING (workspace_id)
WHERE app = 'Processing' AND processing_file_id IS NOT NULL AND image_count IS NOT NULL
GROUP BY ALL
