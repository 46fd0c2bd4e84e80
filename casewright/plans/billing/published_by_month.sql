SELECT workspace_id, date_trunc('month', created_on)::DATE AS billing_month,
    count(*) AS source_count,
    ((sum(published_bytes) * 100 + 536870912) // 1073741824 * 0.01)::DECIMAL(10, 2) AS published_gb
FROM case_artifacts
JOIN (${app_workspaces}) USING (workspace_id)
WHERE kind = 'data_source' AND app = 'Processing'
GROUP BY ALL
