SELECT DISTINCT workspace_id, user_id, email, concat(last_name, ', ', first_name) AS user_name
FROM (SELECT workspace_id, unnest(group_ids) AS group_id FROM workspace_directory)
JOIN (SELECT *, unnest(memberships) AS membership FROM platform_users)
    ON group_id = membership.group_id
WHERE enabled AND email NOT ILIKE '%previewuser%' AND email NOT ILIKE '%vendor.example%'
    AND lower(rtrim(membership.group_name)) NOT IN ('system administrators', 'support staff')
