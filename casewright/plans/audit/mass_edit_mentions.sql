SELECT *, unnest(list_distinct(
    regexp_extract_all(lower(details), 'field id="([1-9][0-9]{0,17})"', 1)
))::BIGINT AS field_id
FROM audit_records
WHERE action_code = 4 AND user_id IS NOT NULL
