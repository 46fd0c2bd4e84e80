WITH hits AS (SELECT *, lower(rtrim(control_number)) AS control_key FROM (${term_hits}))
SELECT workspace_id, report_id, min(control_number) AS control_number,
    min(hits.begin_bates) AS begin_bates, terms
FROM hits
LEFT JOIN (
    SELECT workspace_id, report_id, control_key,
        string_agg(term, '; ' ORDER BY lower(term), term) AS terms
    FROM hits
    GROUP BY ALL
) USING (workspace_id, report_id, control_key)
GROUP BY workspace_id, report_id, control_key, lower(rtrim(hits.begin_bates)), terms
