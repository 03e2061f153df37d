-- The ranked song catalogue: accepted audio lines with metadata fields and subtitle lyrics.
WITH lines AS (
    SELECT line_no, replace(s, '.mp3', '') AS Video_ID
    FROM (SELECT line_no, regexp_replace(line, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS s
          FROM manifest_lines WHERE manifest = 'accepted')
    WHERE s <> ''
),
meta AS (
    SELECT left(file_name, length(file_name) - 10) AS Video_ID, TRY(decode(content)) AS s
    FROM media_files WHERE suffix(file_name, '.info.json')
),
fields AS (
    SELECT Video_ID,
           coalesce(TRY(json_valid(s) AND json_type(s) = 'OBJECT'), FALSE) AS obj, s
    FROM meta
),
catalog_meta AS (
    SELECT Video_ID,
      CASE WHEN obj AND json_exists(s, '$.title') THEN json_extract_string(s, '$.title') ELSE 'Unknown' END AS Title,
      CASE WHEN obj AND json_exists(s, '$.uploader') THEN json_extract_string(s, '$.uploader') ELSE 'Unknown' END AS Uploader,
      CASE WHEN obj AND json_exists(s, '$.duration') THEN TRY_CAST(json_extract_string(s, '$.duration') AS DOUBLE) ELSE 0 END AS Duration_Sec,
      CASE WHEN obj AND json_exists(s, '$.view_count') THEN TRY_CAST(json_extract_string(s, '$.view_count') AS BIGINT) ELSE 0 END AS Views,
      CASE WHEN obj AND json_type(s, '$.tags') = 'ARRAY'
                AND NOT list_contains(list_transform(CAST(json_extract(s, '$.tags') AS JSON[]), lambda t: coalesce(json_type(t) = 'VARCHAR', FALSE)), FALSE)
           THEN array_to_string(CAST(json_extract(s, '$.tags') AS VARCHAR[]), ', ') ELSE '' END AS Tags
    FROM fields
),
vtt AS (
    SELECT left(file_name, length(file_name) - 7) AS Video_ID, TRY(decode(content)) AS text
    FROM media_files WHERE suffix(file_name, '.vi.vtt')
),
vtt_lines AS (
    SELECT Video_ID, text,
      list_filter(
        list_transform(
          list_filter(
            list_transform(string_split_regex(text, '\r\n|\r|\n'),
                           lambda x: regexp_replace(x, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g')),
            lambda x: x <> '' AND NOT contains(x, 'WEBVTT') AND NOT contains(x, '-->')
                      AND NOT starts_with(x, 'Kind:') AND NOT starts_with(x, 'Language:')),
          lambda x: regexp_replace(x, '<[^>]+>', '', 'g')),
        lambda x: x <> '') AS l
    FROM vtt
),
subs AS (
    SELECT Video_ID, text IS NOT NULL AS read_ok,
           CASE WHEN text IS NOT NULL THEN array_to_string(list_filter(l, lambda x, i: i = 1 OR x <> l[i - 1]), ' | ') END AS lyrics
    FROM vtt_lines
),
rows AS (
    SELECT lines.line_no, lines.Video_ID,
      CASE WHEN m.Video_ID IS NULL THEN 'Unknown' ELSE m.Title END AS Title,
      CASE WHEN m.Video_ID IS NULL THEN 'Unknown' ELSE m.Uploader END AS Uploader,
      CASE WHEN m.Video_ID IS NULL THEN 0 ELSE m.Duration_Sec END AS Duration_Sec,
      CASE WHEN m.Video_ID IS NULL THEN 0 ELSE m.Views END AS Views,
      CASE WHEN m.Video_ID IS NULL THEN '' ELSE m.Tags END AS Tags,
      CASE WHEN s.Video_ID IS NULL THEN 'Không có lời bài hát (Sub)' WHEN NOT s.read_ok THEN 'Lỗi đọc Lyrics' ELSE s.lyrics END AS Lyrics,
      '' AS Emotion_Label
    FROM lines LEFT JOIN catalog_meta m ON lines.Video_ID = m.Video_ID LEFT JOIN subs s ON lines.Video_ID = s.Video_ID
)
SELECT row_number() OVER (ORDER BY Views DESC NULLS LAST, Video_ID, line_no) AS rank,
       Video_ID, Title, Uploader, Duration_Sec, Views, Tags, Lyrics, Emotion_Label
FROM rows
