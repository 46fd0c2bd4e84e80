SELECT workspace_id, user_id, field_id, ts, count(artifact_id) AS event_count
FROM (${mass_edit_mentions})
GROUP BY ALL
