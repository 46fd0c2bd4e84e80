SELECT workspace_id, family_key, count(*) AS member_count, count(*) FILTER (is_head) AS head_count,
    min(best_date) FILTER (is_head) AS head_date, min(best_date) AS first_date,
    max(best_date) AS last_date
FROM (${family_members})
WHERE family_key IS NOT NULL
GROUP BY ALL
