WITH tags AS (
    SELECT d.workspace_id, d.artifact_id,
        lower(rtrim(f.artifact_name)) AS field, lower(rtrim(c.artifact_name)) AS choice
    FROM (SELECT workspace_id, artifact_id, unnest(choice_ids) AS id FROM case_documents) AS d
    JOIN case_artifacts AS c ON c.workspace_id = d.workspace_id AND c.artifact_id = d.id
    JOIN case_artifacts AS f ON f.workspace_id = d.workspace_id AND f.artifact_id = c.parent_id
    WHERE c.kind = 'choice' AND f.kind = 'field'
),
members AS (
    SELECT workspace_id, artifact_id, greatest(image_count, 1) AS page_count,
        lower(coalesce(nullif(rtrim(family_group), ''), rtrim(control_number))) AS family_key,
        coalesce('key ' || family_key, 'id ' || artifact_id) AS kin,
        coalesce(lower(rtrim(control_number)) = family_key, false) AS is_head
    FROM case_documents
),
due AS (
    SELECT *, min(artifact_id) OVER (PARTITION BY workspace_id, kin) AS family_id
    FROM members
    SEMI JOIN (
        FROM members JOIN tags USING (workspace_id, artifact_id)
        WHERE field = 'responsiveness' AND choice = 'responsive'
    ) USING (workspace_id, kin)
    ANTI JOIN (FROM tags WHERE field = 'privilege' AND choice = 'privileged')
        USING (workspace_id, artifact_id)
    ANTI JOIN (SELECT workspace_id, doc_id AS artifact_id FROM production_files)
        USING (workspace_id, artifact_id)
),
delivered AS (
    SELECT workspace_id, max(regexp_extract(rtrim(bates), '[0-9]+\z')::BIGINT) AS last_page
    FROM production_files
    WHERE length(regexp_extract(rtrim(bates), '[0-9]+\z')) BETWEEN 1 AND 18
    GROUP BY ALL
),
numbered AS (
    SELECT *, coalesce(last_page, 0) + (sum(page_count) OVER in_order)::BIGINT AS end_page
    FROM due
    LEFT JOIN delivered USING (workspace_id)
    WINDOW in_order AS (PARTITION BY workspace_id ORDER BY family_id, is_head DESC, artifact_id)
)
SELECT workspace_id, artifact_id, page_count, end_page - page_count + 1 AS begin_page, end_page,
    min(end_page - page_count + 1) OVER (PARTITION BY workspace_id, kin) AS family_begin_page,
    max(end_page) OVER (PARTITION BY workspace_id, kin) AS family_end_page
FROM numbered
