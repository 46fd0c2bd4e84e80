SELECT workspace_id, artifact_id, processing_file_id IS NOT NULL AS in_scope,
    coalesce(primary_at, if(in_scope, best_date, NULL)) AS primary_at,
    coalesce(sort_at, if(in_scope, min(best_date) FILTER (is_head AND in_scope) OVER kin, NULL))
        AS sort_at
FROM (${family_members})
WINDOW kin AS (PARTITION BY workspace_id, family_key)
