FROM audit_records
JOIN (${audit_nodes}) USING (details)
WHERE artifact_id IS NOT NULL AND field_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY workspace_id, artifact_id, field_id
    ORDER BY ts DESC, audit_id DESC, node_number DESC
) = 1
