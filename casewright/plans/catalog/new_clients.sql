SELECT min(d.client_number) AS client_number, min(d.client_name) AS client_name
FROM workspace_directory AS d
ANTI JOIN catalog_objects
    ON kind = 'client' AND lower(rtrim(ref_number)) = lower(rtrim(d.client_number))
WHERE lower(rtrim(d.client_number)) <> 'template'
GROUP BY lower(rtrim(d.client_number)), lower(rtrim(d.client_name))
