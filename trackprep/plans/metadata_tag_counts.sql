-- Distinct videos per metadata tag.
WITH docs AS (
    SELECT left(file_name, length(file_name) - 10) AS video_id, TRY(CAST(decode(content) AS JSON)) AS j
    FROM media_files WHERE suffix(file_name, '.info.json')
),
tags AS (
    SELECT video_id, unnest(CAST(j->'tags' AS VARCHAR[])) AS tag
    FROM docs WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.tags') = 'ARRAY'
)
SELECT tag, count(DISTINCT video_id) AS n_videos FROM tags WHERE tag IS NOT NULL GROUP BY tag
