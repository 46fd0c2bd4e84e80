SELECT workspace_id, count(*) AS user_count,
    string_agg(user_name, '; ' ORDER BY lower(user_name), user_name) AS user_list
FROM (${billable_people})
GROUP BY ALL
