SELECT DISTINCT workspace_id, user_id, concat(last_name, ', ', first_name) AS full_name
FROM (SELECT workspace_id, unnest(group_ids) AS group_id FROM workspace_directory)
JOIN (SELECT *, unnest(memberships) AS membership FROM platform_users)
    ON group_id = membership.group_id
WHERE full_name ILIKE '%ar%'
