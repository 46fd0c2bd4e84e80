WITH elements AS (FROM (${audit_elements}) WHERE root = 'auditElement'),
choices AS (
    SELECT details, branch,
        first(text ORDER BY place) FILTER (is_set) AS set_choice,
        first(text ORDER BY place) FILTER (NOT is_set) AS unset_choice,
        first(choice_id ORDER BY place) FILTER (is_set) AS set_choice_id,
        first(choice_id ORDER BY place) FILTER (NOT is_set) AS unset_choice_id,
        list({place: place, is_set: is_set, choice_id: choice_id}) AS events
    FROM (
        SELECT *, tag = 'setChoice' AS is_set,
            try_cast(regexp_extract(text, '^[+-]?[0-9]+\z') AS BIGINT) AS choice_id
        FROM elements
    )
    WHERE depth = 3 AND tag IN ('setChoice', 'unsetChoice')
    GROUP BY ALL
)
SELECT details, row_number() OVER (PARTITION BY details ORDER BY place) AS node_number,
    try_cast(regexp_extract(token, '\sid="\s*([+-]?[0-9]+)\s*"', 1) AS BIGINT) AS field_id,
    (regexp_extract_all(token, '\sname="([^"]*)"', 1)[1])
        .replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"').replace('&amp;', '&')
        AS field_name,
    choices.* EXCLUDE (details, branch)
FROM elements
LEFT JOIN choices USING (details, branch)
WHERE depth = 2 AND tag = 'field'
