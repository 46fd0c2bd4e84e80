WITH labels AS (
    SELECT workspace_id, artifact_id,
        regexp_extract(lower(rtrim(begin_bates)), '(?s)^(.*?)([0-9]+)\z', ['text', 'digits']) AS b,
        regexp_extract(lower(rtrim(end_bates)), '(?s)^(.*?)([0-9]+)\z', ['text', 'digits']) AS e
    FROM case_documents
),
ranges AS (
    SELECT workspace_id, artifact_id, b.text AS bates_prefix, try_cast(b.digits AS BIGINT) AS low,
        try_cast(e.digits AS BIGINT) AS high
    FROM labels
    WHERE b.text = e.text AND length(b.digits) <= 18 AND length(e.digits) <= 18 AND low <= high
)
SELECT workspace_id, x.artifact_id AS first_id, y.artifact_id AS second_id, bates_prefix,
    greatest(x.low, y.low) AS overlap_start, least(x.high, y.high) AS overlap_end
FROM ranges AS x
JOIN ranges AS y USING (workspace_id, bates_prefix)
WHERE first_id < second_id AND overlap_start <= overlap_end
