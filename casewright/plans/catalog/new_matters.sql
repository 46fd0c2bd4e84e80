SELECT min(matter_number) AS matter_number, min(matter_name) AS matter_name,
    min(client_number) AS client_number, md5(to_json(matter)::VARCHAR)::UUID::VARCHAR AS guid
FROM (
    SELECT *,
        [lower(rtrim(part)) FOR part IN [matter_number, matter_name, client_number]] AS matter
    FROM workspace_directory
)
ANTI JOIN catalog_objects ON kind = 'matter' AND lower(rtrim(ref_number)) = matter[1]
WHERE matter[1] NOT IN ('template', 'internal')
GROUP BY matter
