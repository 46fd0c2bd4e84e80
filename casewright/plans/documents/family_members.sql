SELECT *,
    lower(rtrim(if(rtrim(family_group) <> '', family_group, control_number))) AS family_key,
    coalesce(lower(rtrim(control_number)) = family_key, false) AS is_head,
    coalesce(sent_at, received_at, modified_at, created_at) AS best_date
FROM case_documents
