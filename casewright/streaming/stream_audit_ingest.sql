SELECT workspace_id, ts::DATE AS event_day, count(*) AS record_count,
    count(*) FILTER (loaded_at > ts + INTERVAL 24 HOUR) AS late_count,
    max(loaded_at) AS last_loaded_at
FROM (SELECT DISTINCT * FROM audit_records)
GROUP BY ALL
