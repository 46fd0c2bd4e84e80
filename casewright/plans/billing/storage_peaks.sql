SELECT workspace_id, date_key, cold_state, max(size_gb) AS peak_gb
FROM (${samples_in_gib})
WHERE billing_month = '2024-06-01' AND workspace_id IN (SELECT workspace_id FROM billing_ledger)
GROUP BY ALL
