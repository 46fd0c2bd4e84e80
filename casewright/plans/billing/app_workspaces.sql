SELECT DISTINCT workspace_id, metered.app, db_location
FROM (SELECT workspace_id, db_location, unnest(applications) AS listed FROM workspace_directory)
JOIN (VALUES ('Processing'), ('Translate')) AS metered(app)
    ON lower(rtrim(listed.app)) = lower(metered.app)
WHERE listed.installed AND workspace_id <> -1
