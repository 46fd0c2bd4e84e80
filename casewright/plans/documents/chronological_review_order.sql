SELECT workspace_id, artifact_id, head_date AS family_date,
    row_number() OVER (
        PARTITION BY workspace_id
        ORDER BY head_date NULLS LAST, family_key NULLS LAST, is_head DESC, artifact_id
    ) AS review_position
FROM (${family_members})
LEFT JOIN (${family_head_dates}) USING (workspace_id, family_key)
