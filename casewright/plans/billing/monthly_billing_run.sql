WITH registry AS (${registry_sync})
SELECT workspace_id, workspace_name, matter_number, status, metered.hosted_gb,
    metered.published_gb, posted.archive_gb, roster.user_count, roster.user_list,
    metered.translation_units, metered.page_count, review_gb,
    (metered.hosted_gb - review_gb)::DECIMAL(10, 2) AS repository_gb, posted.deleted_on
FROM (
    SELECT workspace_id, DATE '2024-06-01' AS billing_month
    FROM (SELECT workspace_id FROM registry UNION SELECT workspace_id FROM billing_ledger)
)
LEFT JOIN registry USING (workspace_id)
LEFT JOIN billing_ledger AS posted USING (workspace_id, billing_month)
LEFT JOIN (${metered_by_month}) AS metered USING (workspace_id, billing_month)
LEFT JOIN (FROM (${rosters}) SEMI JOIN registry USING (workspace_id)) AS roster USING (workspace_id)
LEFT JOIN (${linked_peaks}) USING (workspace_id)
