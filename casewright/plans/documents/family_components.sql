WITH RECURSIVE evidence AS (
    SELECT workspace_id, artifact_id, kind, lower(rtrim(text)) AS value
    FROM (
        SELECT workspace_id, artifact_id, unnest(['number', 'number', 'bates']) AS kind,
            unnest([control_number, family_group, begin_attach]) AS text
        FROM case_documents
    )
    WHERE rtrim(text) <> ''
),
spokes AS (
    SELECT workspace_id, artifact_id,
        min(artifact_id) OVER (PARTITION BY workspace_id, kind, value) AS neighbour
    FROM evidence
),
links AS (FROM spokes UNION SELECT workspace_id, neighbour, artifact_id FROM spokes),
reached AS (
    SELECT workspace_id, artifact_id, artifact_id AS origin
    FROM case_documents
    UNION
    SELECT workspace_id, neighbour, origin
    FROM reached
    JOIN links USING (workspace_id, artifact_id)
    WHERE neighbour > origin
)
SELECT workspace_id, artifact_id, min(origin) AS component_id,
    count(*) OVER (PARTITION BY workspace_id, min(origin)) AS component_size
FROM reached
GROUP BY workspace_id, artifact_id
