-- Videos, total views and mean duration per uploader of parsed metadata files.
WITH docs AS (
    SELECT TRY(CAST(decode(content) AS JSON)) AS j
    FROM media_files WHERE suffix(file_name, '.info.json')
),
meta AS (
    SELECT j->>'uploader' AS uploader,
           CASE WHEN json_type(j, '$.view_count') IN ('BIGINT', 'UBIGINT') THEN CAST(j->>'view_count' AS BIGINT) END AS view_count,
           CASE WHEN json_type(j, '$.duration') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(j->>'duration' AS DOUBLE) END AS duration
    FROM docs WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.uploader') = 'VARCHAR'
)
SELECT uploader, count(*) AS videos, sum(view_count) AS total_views, avg(duration) AS mean_duration
FROM meta GROUP BY uploader
