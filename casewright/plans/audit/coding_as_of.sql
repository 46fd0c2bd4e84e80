SELECT workspace_id, artifact_id, field_id, choice_id, ts AS set_at, user_id AS set_by
FROM audit_records
JOIN (SELECT details, field_id, unnest(events, recursive := true) FROM (${audit_nodes}))
    USING (details)
WHERE ts < '2024-06-01' AND artifact_id IS NOT NULL AND field_id IS NOT NULL
    AND choice_id IS NOT NULL
QUALIFY is_set AND row_number() OVER (
    PARTITION BY workspace_id, artifact_id, field_id, choice_id
    ORDER BY ts DESC, audit_id DESC, place DESC
) = 1
