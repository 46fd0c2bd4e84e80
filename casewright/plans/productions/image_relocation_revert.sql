SELECT workspace_id, file_id, f.guid, f.file_location,
    f.file_location IS DISTINCT FROM relocated.file_location AS reverted
FROM case_files AS f
JOIN (${produced_image_relocation}) AS relocated USING (workspace_id, file_id)
