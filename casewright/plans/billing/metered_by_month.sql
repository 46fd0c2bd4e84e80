SELECT workspace_id, billing_month, hosted_gb, published_gb, translation_units, page_count
FROM (${hosted_by_month})
FULL JOIN (${published_by_month}) USING (workspace_id, billing_month)
FULL JOIN (${imaged_by_month}) USING (workspace_id, billing_month)
FULL JOIN (
    SELECT workspace_id, date_trunc('month', created_on)::DATE AS billing_month,
        sum(units)::BIGINT AS translation_units
    FROM (${translation_charges})
    GROUP BY ALL
) USING (workspace_id, billing_month)
