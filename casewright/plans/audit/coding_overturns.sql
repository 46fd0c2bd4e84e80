WITH decisions AS (
    SELECT workspace_id, user_id, lead(user_id) OVER history <> user_id AS rechecked,
        lead(set_choice_id) OVER history <> set_choice_id AS changed
    FROM (SELECT DISTINCT * FROM audit_records)
    JOIN (${audit_nodes}) USING (details)
    WHERE action_code IN (3, 4) AND artifact_id IS NOT NULL AND user_id IS NOT NULL
        AND field_id IS NOT NULL AND set_choice_id IS NOT NULL
    WINDOW history AS (
        PARTITION BY workspace_id, artifact_id, field_id ORDER BY ts, audit_id, node_number
    )
)
SELECT workspace_id, user_id, count(*) AS decision_count,
    count(*) FILTER (rechecked) AS rechecked_count,
    count(*) FILTER (rechecked AND changed) AS overturned_count,
    overturned_count / nullif(rechecked_count, 0) AS overturn_rate
FROM decisions
GROUP BY workspace_id, user_id
