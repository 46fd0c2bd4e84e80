SELECT extension, count(*) AS file_count
FROM (${replaceable_images})
GROUP BY ALL
