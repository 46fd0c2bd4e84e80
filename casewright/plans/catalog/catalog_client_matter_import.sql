WITH listed AS (
    SELECT 'client' AS kind, workspace_id, client_number AS number, client_name AS name
    FROM workspace_directory
    WHERE lower(rtrim(client_number)) <> 'template'
    UNION ALL
    SELECT 'matter', workspace_id, matter_number, matter_name
    FROM workspace_directory
    WHERE lower(rtrim(matter_number)) NOT IN ('template', 'internal')
),
missing AS (
    SELECT kind, first(number ORDER BY workspace_id) AS ref_number,
        first(name ORDER BY workspace_id) AS object_name,
        count(DISTINCT lower(rtrim(name))) AS name_count
    FROM listed
    ANTI JOIN catalog_objects AS c
        ON c.kind = listed.kind AND lower(rtrim(c.ref_number)) = lower(rtrim(number))
    GROUP BY kind, lower(rtrim(number))
)
SELECT kind, ref_number,
    (SELECT greatest(max(object_id), 0) FROM catalog_objects)
        + row_number() OVER (ORDER BY kind, ref_number) AS object_id,
    object_name, name_count
FROM missing
