WITH payloads AS (SELECT DISTINCT details FROM case_files)
FROM case_files
LEFT JOIN (
    SELECT details,
        try_cast(regexp_extract(first(text ORDER BY place), '^[+-]?[0-9]+\z') AS BIGINT)
            AS named_production_id
    FROM (${xml_elements})
    WHERE depth = 1 AND tag = 'productionid'
    GROUP BY ALL
) USING (details)
