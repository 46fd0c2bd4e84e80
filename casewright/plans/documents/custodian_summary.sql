WITH held AS (
    SELECT DISTINCT workspace_id, artifact_id AS doc_id, best_date,
        lower(rtrim(entry.full_name)) AS custodian
    FROM (SELECT *, unnest(custodians) AS entry FROM (${family_members}))
    WHERE entry.full_name IS NOT NULL
)
SELECT workspace_id, custodian, count(*) AS doc_count, count(*) FILTER (holders = 1) AS sole_count,
    count(hit.doc_id) AS hit_count, count(produced.doc_id) AS produced_count,
    min(best_date) AS first_date, max(best_date) AS last_date
FROM (SELECT *, count(*) OVER (PARTITION BY workspace_id, doc_id) AS holders FROM held)
LEFT JOIN (SELECT DISTINCT workspace_id, doc_id FROM term_links) AS hit USING (workspace_id, doc_id)
LEFT JOIN (SELECT DISTINCT workspace_id, doc_id FROM production_files) AS produced
    USING (workspace_id, doc_id)
GROUP BY ALL
