SELECT *, (sum(units) OVER (PARTITION BY workspace_id))::BIGINT AS month_units
FROM (
    SELECT workspace_id, strftime(created_on, '%m/%d/%Y') AS usage_day, count(*) AS doc_count,
        sum(units)::BIGINT AS units
    FROM (${translation_charges})
    WHERE date_trunc('month', created_on) = '2024-06-01'
    GROUP BY ALL
)
