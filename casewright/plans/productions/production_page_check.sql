SELECT d.workspace_id, production_id, artifact_id, count(*) AS listed_pages,
    count(*) - count(bates) AS unlabelled_pages, image_count,
    coalesce(image_count = count(*), false) AS count_ok,
    count(*) FILTER (lower(rtrim(bates)) = lower(rtrim(begin_bates))) > 0 AS begin_ok,
    count(*) FILTER (lower(rtrim(bates)) = lower(rtrim(end_bates))) > 0 AS end_ok
FROM case_documents AS d
JOIN production_files AS p ON p.workspace_id = d.workspace_id AND doc_id = artifact_id
GROUP BY d.workspace_id, production_id, artifact_id, image_count
HAVING NOT (count_ok AND begin_ok AND end_ok) OR unlabelled_pages > 0
