SELECT workspace_id, min(ts) AS first_ts, max(ts) AS last_ts
FROM audit_records
GROUP BY ALL
