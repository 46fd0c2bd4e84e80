SELECT workspace_id, file_id, guid, coalesce(new_location, f.file_location) AS file_location,
    new_location IS NOT NULL AS moved
FROM case_files AS f
LEFT JOIN (${replaceable_images}) USING (workspace_id, file_id, guid)
