WITH split AS (
    SELECT *, [line FOR line IN string_split(text, chr(10))
        IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM (${document_words})
), phrases AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
        unnest([words[i:i + 2] FOR i IN range(1, len(words) - 1)]) AS phrase
    FROM split
), repeated AS (
    SELECT doc_id, place FROM phrases QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM (SELECT *, unnest([0, 1, 2]) AS step FROM repeated)
    GROUP BY ALL
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
