SELECT workspace_id, user_id, field_id, ts, count(DISTINCT artifact_id) AS doc_count
FROM (${mass_edit_mentions})
WHERE date_trunc('month', ts) = '2024-06-01'
GROUP BY ALL
