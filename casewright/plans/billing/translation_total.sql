SELECT workspace_id, DATE '2024-06-01' AS billing_month, sum(units)::BIGINT AS translation_units
FROM (${translation_units})
GROUP BY ALL
