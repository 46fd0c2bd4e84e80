SELECT workspace_id, min(a.email) AS email, min(a.user_name) AS user_name
FROM (${billable_accounts}) AS a
GROUP BY workspace_id, lower(rtrim(a.email)), lower(rtrim(a.user_name))
