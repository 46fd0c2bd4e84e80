WITH entries AS (
    SELECT workspace_id, control_number, lower(rtrim(control_number)) AS control_key,
        unnest(custodians, recursive := true)
    FROM case_documents
)
SELECT workspace_id, min(control_number) AS control_number, min(e.admin_tag) AS admin_tag,
    all_custodians
FROM entries AS e
LEFT JOIN (
    SELECT workspace_id, control_key,
        string_agg(full_name, '; ' ORDER BY lower(full_name), full_name) AS all_custodians
    FROM entries
    GROUP BY ALL
) USING (workspace_id, control_key)
GROUP BY workspace_id, control_key, lower(rtrim(e.admin_tag)), all_custodians
