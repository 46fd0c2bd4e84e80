SELECT workspace_id, user_id, window_start, count(DISTINCT artifact_id) AS doc_count,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(unnest([0, 5])) AS window_start
    FROM audit_records
    WHERE action_code = 4 AND user_id IS NOT NULL AND artifact_id IS NOT NULL
)
GROUP BY ALL
HAVING doc_count >= 10
