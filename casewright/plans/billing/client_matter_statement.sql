SELECT billing_month,
    CASE grouping(client_number, matter_number) WHEN 0 THEN 'matter' WHEN 1 THEN 'client' ELSE 'all'
    END AS total_level,
    client_number, matter_number, count(*) AS workspace_count,
    sum(hosted_gb)::DECIMAL(20, 2) AS hosted_gb, sum(published_gb)::DECIMAL(20, 2) AS published_gb,
    sum(archive_gb)::DECIMAL(20, 2) AS archive_gb, sum(user_count)::BIGINT AS user_count,
    sum(translation_units)::BIGINT AS translation_units, sum(page_count)::BIGINT AS page_count
FROM billing_ledger
LEFT JOIN (
    SELECT workspace_id, upper(rtrim(client_number)) AS client_number,
        upper(rtrim(matter_number)) AS matter_number
    FROM billing_registry
) USING (workspace_id)
GROUP BY billing_month, ROLLUP (client_number, matter_number)
