SELECT workspace_id, billing_month, max(size_gb) AS hosted_gb,
    max(size_gb) FILTER (loaded_at < '2024-07-02') AS hosted_gb_at_close
FROM (${samples_in_gib})
LEFT JOIN billing_ledger USING (workspace_id, billing_month)
WHERE archive_gb IS NULL
GROUP BY ALL
