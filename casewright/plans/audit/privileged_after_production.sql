WITH markings AS (
    SELECT DISTINCT workspace_id, audit_id, a.artifact_id AS doc_id, user_id, ts
    FROM audit_records AS a
    JOIN (SELECT details, unnest(events, recursive := true) FROM (${audit_nodes})) USING (details)
    JOIN (SELECT *, artifact_id AS choice_id FROM case_artifacts) USING (workspace_id, choice_id)
    WHERE is_set AND kind = 'choice' AND lower(rtrim(artifact_name)) = 'privileged'
)
SELECT workspace_id, production_id, doc_id, created_on AS produced_at, count(*) AS marking_count,
    min(ts) AS first_marked_at, first(user_id ORDER BY ts, audit_id) AS first_marked_by
FROM (SELECT DISTINCT workspace_id, production_id, doc_id FROM production_files)
JOIN (SELECT *, artifact_id AS production_id FROM case_artifacts)
    USING (workspace_id, production_id)
JOIN markings USING (workspace_id, doc_id)
WHERE kind = 'production' AND ts > created_on
GROUP BY ALL
