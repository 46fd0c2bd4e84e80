SELECT workspace_id, report_id, count(DISTINCT lower(rtrim(control_number))) AS doc_count
FROM (${term_hits})
GROUP BY ALL
