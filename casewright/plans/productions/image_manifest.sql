SELECT workspace_id, file_id, guid, doc_id, production_id, bates,
    file_location AS original_location, new_location,
    count(*) OVER (PARTITION BY lower(new_location)) AS path_uses
FROM (${replaceable_images})
