-- Every metadata file as typed columns; files that are not a UTF-8 JSON object give parse_ok false.
WITH files AS (
    SELECT left(file_name, length(file_name) - 10) AS video_id, TRY(decode(content)) AS s
    FROM media_files WHERE suffix(file_name, '.info.json')
),
parsed AS (
    SELECT video_id, s, coalesce(TRY(json_valid(s) AND json_type(s) = 'OBJECT'), FALSE) AS ok FROM files
)
SELECT video_id, ok AS parse_ok,
  CASE WHEN ok THEN json_keys(s) END AS keys,
  CASE WHEN ok AND json_type(s, '$.title') = 'VARCHAR' THEN json_extract_string(s, '$.title') END AS title,
  CASE WHEN ok AND json_type(s, '$.uploader') = 'VARCHAR' THEN json_extract_string(s, '$.uploader') END AS uploader,
  CASE WHEN ok AND json_type(s, '$.view_count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(s, '$.view_count') AS BIGINT) END AS view_count,
  CASE WHEN ok AND json_type(s, '$.duration') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(s, '$.duration') AS DOUBLE) END AS duration,
  CASE WHEN ok AND json_type(s, '$.tags') = 'ARRAY'
            AND NOT list_contains(list_transform(CAST(json_extract(s, '$.tags') AS JSON[]), lambda t: coalesce(json_type(t) IN ('VARCHAR', 'NULL'), TRUE)), FALSE)
       THEN CAST(json_extract(s, '$.tags') AS VARCHAR[]) END AS tags
FROM parsed
