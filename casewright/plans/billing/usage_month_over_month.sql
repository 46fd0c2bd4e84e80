WITH peaks AS (
    SELECT workspace_id, billing_month, max(size_gb) AS peak_gb
    FROM (${samples_in_gib})
    WHERE size_gb IS NOT NULL
    GROUP BY ALL
)
SELECT this.workspace_id, this.billing_month AS usage_month, this.peak_gb,
    prior.peak_gb AS previous_gb, (this.peak_gb - prior.peak_gb)::DECIMAL(10, 2) AS change_gb,
    coalesce(change_gb >= 1 AND this.peak_gb > 1.25 * prior.peak_gb, false) AS jumped,
    hosted_gb AS posted_gb
FROM peaks AS this
LEFT JOIN billing_ledger USING (workspace_id, billing_month)
LEFT JOIN peaks AS prior ON prior.workspace_id = this.workspace_id
    AND prior.billing_month + INTERVAL 1 MONTH = this.billing_month
