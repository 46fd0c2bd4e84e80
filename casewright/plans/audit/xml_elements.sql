-- The elements of each well-formed text in payloads(details), found by counting open tags.
WITH tokens AS (
    SELECT details, unnest(pieces) AS token, generate_subscripts(pieces, 1) AS place
    FROM (
        SELECT details, regexp_extract_all(
            regexp_replace(details, '^<\?xml[^>]*\?>', ''), '<[^<>]*>|[^<]+|<'
        ) AS pieces
        FROM payloads
    )
),
steps AS (
    SELECT *, regexp_extract(token, '^</?([^\s/>]+)', 1) AS tag,
        CASE WHEN token LIKE '</%' THEN -1 WHEN token LIKE '<%' AND token NOT LIKE '%/>' THEN 1
            ELSE 0 END AS step
    FROM tokens
),
nested AS (
    SELECT *, sum(step) OVER so_far + (step <> 1)::INT AS depth,
        if(step = 1 AND lead(token) OVER so_far NOT LIKE '<%', lead(token) OVER so_far, '') AS text
    FROM steps
    WINDOW so_far AS (PARTITION BY details ORDER BY place)
    QUALIFY token LIKE '<%'
),
well_formed AS (
    SELECT details
    FROM (
        SELECT *, lag(tag) OVER (PARTITION BY details, depth ORDER BY place) AS opened FROM nested
    )
    GROUP BY details
    HAVING sum(step) = 0 AND bool_and(depth > 0 AND token <> '<' AND (step >= 0 OR tag = opened))
)
SELECT details, place, depth, tag, token, nullif(trim(text, e' \t\r\n'), '') AS text,
    arg_max(tag, place) FILTER (depth = 1) OVER so_far AS root,
    max(place) FILTER (depth = 2) OVER so_far AS branch
FROM nested
SEMI JOIN well_formed USING (details)
WHERE step >= 0
WINDOW so_far AS (PARTITION BY details ORDER BY place)
