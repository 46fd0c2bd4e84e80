SELECT workspace_id, max(linked_gb) AS review_gb
FROM (${samples_in_gib})
WHERE billing_month = '2024-06-01' AND is_repository
GROUP BY ALL
