WITH used AS (
    SELECT DISTINCT workspace_id, regexp_replace(label, '[0-9]+\z', '') AS bates_prefix,
        regexp_extract(label, '[0-9]+\z')::BIGINT AS number
    FROM (SELECT workspace_id, lower(rtrim(bates)) AS label FROM production_files)
    WHERE length(regexp_extract(label, '[0-9]+\z')) BETWEEN 1 AND 18
)
SELECT workspace_id, bates_prefix, number + 1 AS gap_start,
    lead(number) OVER (PARTITION BY workspace_id, bates_prefix ORDER BY number) - 1 AS gap_end,
    gap_end - gap_start + 1 AS missing_pages
FROM used
QUALIFY missing_pages > 0
