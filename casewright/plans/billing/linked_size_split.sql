SELECT workspace_id, review_gb, (hosted_gb - review_gb)::DECIMAL(10, 2) AS repository_gb
FROM (${linked_peaks})
JOIN (${hosted_size_post}) USING (workspace_id)
