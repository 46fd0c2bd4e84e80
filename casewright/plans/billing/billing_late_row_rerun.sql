SELECT workspace_id, hosted_gb_at_close AS first_hosted_gb, hosted_gb AS final_hosted_gb,
    page_count_at_close AS first_page_count, page_count AS final_page_count,
    hosted_gb_at_close IS DISTINCT FROM hosted_gb
        OR page_count_at_close IS DISTINCT FROM page_count AS changed
FROM (SELECT workspace_id, DATE '2024-06-01' AS billing_month FROM billing_registry)
LEFT JOIN (${hosted_by_month}) USING (workspace_id, billing_month)
LEFT JOIN (${imaged_by_month}) USING (workspace_id, billing_month)
