WITH hits AS (
    SELECT *, count(*) OVER (PARTITION BY workspace_id, report_id, term_id) AS docs
    FROM (SELECT DISTINCT * FROM term_links)
)
SELECT workspace_id, report_id, x.term_id AS first_term_id, y.term_id AS second_term_id,
    count(*) AS shared_docs, x.docs AS first_docs, y.docs AS second_docs,
    count(*) / (x.docs + y.docs - count(*)) AS jaccard
FROM hits AS x
JOIN hits AS y USING (workspace_id, report_id, doc_id)
WHERE x.term_id < y.term_id
GROUP BY workspace_id, report_id, x.term_id, y.term_id, x.docs, y.docs
