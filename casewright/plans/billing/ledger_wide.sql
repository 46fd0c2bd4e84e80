WITH entries AS (SELECT * EXCLUDE (deleted_on) FROM billing_ledger)
SELECT workspace_id,
    COLUMNS(jan.* EXCLUDE (workspace_id, billing_month)) AS '\0_202401',
    COLUMNS(feb.* EXCLUDE (workspace_id, billing_month)) AS '\0_202402',
    COLUMNS(mar.* EXCLUDE (workspace_id, billing_month)) AS '\0_202403',
    COLUMNS(apr.* EXCLUDE (workspace_id, billing_month)) AS '\0_202404',
    COLUMNS(may.* EXCLUDE (workspace_id, billing_month)) AS '\0_202405',
    COLUMNS(jun.* EXCLUDE (workspace_id, billing_month)) AS '\0_202406'
FROM (SELECT DISTINCT workspace_id FROM entries)
LEFT JOIN (FROM entries WHERE billing_month = '2024-01-01') AS jan USING (workspace_id)
LEFT JOIN (FROM entries WHERE billing_month = '2024-02-01') AS feb USING (workspace_id)
LEFT JOIN (FROM entries WHERE billing_month = '2024-03-01') AS mar USING (workspace_id)
LEFT JOIN (FROM entries WHERE billing_month = '2024-04-01') AS apr USING (workspace_id)
LEFT JOIN (FROM entries WHERE billing_month = '2024-05-01') AS may USING (workspace_id)
LEFT JOIN (FROM entries WHERE billing_month = '2024-06-01') AS jun USING (workspace_id)
