WITH records AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY workspace_id, user_id ORDER BY ts) AS pause
    FROM (SELECT DISTINCT * FROM audit_records WHERE action_code IN (1, 3) AND user_id IS NOT NULL)
)
SELECT workspace_id, user_id, min(ts) AS started_at, max(ts) AS ended_at,
    count(*) FILTER (action_code = 1) AS view_count, count(*) FILTER (action_code = 3) AS edit_count
FROM (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
        OVER (PARTITION BY workspace_id, user_id ORDER BY ts) AS session_number
    FROM records
)
GROUP BY workspace_id, user_id, session_number
