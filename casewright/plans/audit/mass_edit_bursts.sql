WITH records AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY workspace_id, user_id ORDER BY ts) AS pause
    FROM (SELECT DISTINCT * FROM audit_records WHERE action_code = 4 AND user_id IS NOT NULL)
)
SELECT workspace_id, user_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS record_count,
    count(DISTINCT ts) AS batch_count, count(DISTINCT artifact_id) AS doc_count
FROM (
    SELECT *, count(*) FILTER (pause > INTERVAL 5 SECOND)
        OVER (PARTITION BY workspace_id, user_id ORDER BY ts) AS burst
    FROM records
)
GROUP BY workspace_id, user_id, burst
