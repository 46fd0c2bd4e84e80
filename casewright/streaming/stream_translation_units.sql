SELECT workspace_id, date_trunc('month', created_on)::DATE AS usage_month, count(*) AS doc_count,
    sum(units)::BIGINT AS units
FROM (${translation_charges})
GROUP BY ALL
