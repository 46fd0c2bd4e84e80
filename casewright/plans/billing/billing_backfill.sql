FROM (
    SELECT workspace_id, make_date(2024, unnest([1, 2, 3, 4, 5, 6]), 1) AS billing_month
    FROM billing_registry
)
LEFT JOIN (${metered_by_month}) USING (workspace_id, billing_month)
