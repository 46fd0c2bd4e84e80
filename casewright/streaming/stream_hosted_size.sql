SELECT workspace_id, billing_month AS usage_month, max(size_gb) AS peak_gb,
    last(size_gb ORDER BY ts, size_gb) AS latest_gb, max(ts) AS last_sample_at
FROM (${samples_in_gib})
WHERE size_gb IS NOT NULL
GROUP BY ALL
