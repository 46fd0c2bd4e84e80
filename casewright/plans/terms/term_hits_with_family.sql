WITH members AS (
    SELECT workspace_id, artifact_id AS doc_id,
        coalesce('key ' || family_key, 'id ' || artifact_id) AS kin
    FROM (${family_members})
),
hits AS (
    SELECT *, count(*) OVER (PARTITION BY workspace_id, report_id, doc_id) AS terms
    FROM (SELECT DISTINCT * FROM (${term_hits}))
    JOIN members USING (workspace_id, doc_id)
)
SELECT workspace_id, report_id, term_id, term, count(DISTINCT hits.doc_id) AS doc_count,
    count(DISTINCT hits.doc_id) FILTER (terms = 1) AS unique_count,
    count(DISTINCT members.doc_id) AS with_family_count
FROM hits
JOIN members USING (workspace_id, kin)
GROUP BY ALL
