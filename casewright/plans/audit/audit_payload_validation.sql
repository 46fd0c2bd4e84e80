WITH readable AS (
    SELECT details, bool_or(root = 'auditElement') AS has_root,
        bool_or(root = 'auditElement' AND depth = 2 AND tag = 'field') AS has_fields
    FROM (${audit_elements})
    GROUP BY ALL
)
SELECT workspace_id, action_code,
    CASE
        WHEN NOT regexp_matches(coalesce(details, ''), '\S') THEN 'missing'
        WHEN has_fields THEN 'ok'
        WHEN has_root THEN 'no_fields'
        WHEN NOT has_root OR details NOT LIKE '%<%' THEN 'other_root'
        ELSE 'malformed'
    END AS verdict,
    count(DISTINCT audit_id) AS record_count, count(*) - count(DISTINCT audit_id) AS copy_count
FROM audit_records
LEFT JOIN readable USING (details)
GROUP BY ALL
