WITH members AS (
    SELECT workspace_id, family_key, is_head, coalesce(productions, []) AS productions
    FROM (${family_members})
    LEFT JOIN (
        SELECT workspace_id, doc_id AS artifact_id, list(DISTINCT production_id) AS productions
        FROM production_files
        GROUP BY ALL
    ) USING (workspace_id, artifact_id)
)
SELECT workspace_id, production_id, family_key,
    count(*) FILTER (production_id IN productions) AS produced_count,
    count(*) FILTER (production_id NOT IN productions) AS missing_count,
    count(*) FILTER (len(productions) = 0) AS never_produced_count,
    bool_or(is_head AND production_id NOT IN productions) AS head_missing
FROM (SELECT DISTINCT workspace_id, family_key, unnest(productions) AS production_id FROM members)
JOIN members USING (workspace_id, family_key)
GROUP BY ALL
HAVING missing_count > 0
