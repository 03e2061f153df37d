-- The audio bytes of the accepted files.
SELECT s.video_id, s.file_name, m.content
FROM (WITH audio AS (
    SELECT file_name, replace(file_name, '.mp3', '') AS video_id FROM media_files WHERE suffix(file_name, '.mp3')
),
meta AS (
    SELECT left(file_name, length(file_name) - 10) AS video_id, TRY(decode(content)) AS s
    FROM media_files WHERE suffix(file_name, '.info.json')
),
music AS (
    SELECT video_id FROM meta
    WHERE coalesce(TRY(json_valid(s) AND json_type(s) = 'OBJECT'), FALSE)
      AND (NOT json_exists(s, '$.title')
           OR (json_type(s, '$.title') = 'VARCHAR'
               AND NOT regexp_matches(lower(json_extract_string(s, '$.title')),
                   'beat|instrumental|karaoke|reaction|teaser|trailer|behind the scenes|bts|choreography|dance|diary|kham pha|making of|tap tap|vlog')))
),
langs AS (
    SELECT video_id FROM (
        SELECT DISTINCT ON (video_id) video_id,
               list_sort(list_transform(map_entries(probs), lambda e: {'p': e.value, 'k': e.key}), 'DESC')[1].k AS top
        FROM lang_scores)
    WHERE top = 'vi'
)
SELECT video_id, file_name FROM audio
WHERE video_id IN (SELECT video_id FROM music) AND video_id IN (SELECT video_id FROM langs)) s JOIN media_files m ON s.file_name = m.file_name
