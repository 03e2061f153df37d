-- How many items survive each curation stage.
SELECT 'links_kept' AS stage, (SELECT count(*) FROM (WITH rows AS (
    SELECT DISTINCT ON (source_rank, pos) *
    FROM listing_entries
    WHERE source_kind IN ('channel', 'artist_search')
),
limited AS (
    SELECT *, dense_rank() OVER (PARTITION BY source_rank ORDER BY pos) AS rk FROM rows
),
gated AS (
    SELECT source_rank, pos, video_id, lower(title) AS lt
    FROM limited
    WHERE rk <= CASE source_kind WHEN 'channel' THEN 1000 ELSE 200 END
      AND video_id IS NOT NULL AND video_id <> '' AND title IS NOT NULL AND title <> ''
      AND duration IS NOT NULL AND duration BETWEEN 150 AND 360
      AND coalesce(view_count, 0) >= 30000
      AND NOT (
        contains(lower(title), '8d') OR contains(lower(title), 'beat') OR contains(lower(title), 'compilation')
        OR contains(lower(title), 'concert') OR contains(lower(title), 'cover') OR contains(lower(title), 'fanmade')
        OR contains(lower(title), 'full album') OR contains(lower(title), 'instrumental')
        OR contains(lower(title), 'karaoke') OR contains(lower(title), 'live') OR contains(lower(title), 'parody')
        OR contains(lower(title), 'playlist') OR contains(lower(title), 'reaction') OR contains(lower(title), 'remix')
        OR contains(lower(title), 'slowed') OR contains(lower(title), 'sped') OR contains(lower(title), 'stage')
        OR contains(lower(title), 'teaser') OR contains(lower(title), 'trailer'))
),
keyed AS (
    SELECT source_rank, pos, video_id,
      trim(regexp_replace(
        regexp_replace(
          regexp_replace(regexp_replace(regexp_replace(
            regexp_replace(regexp_replace(lt, '\([^)\n]*\)', '', 'g'), '\[[^\]\n]*\]', '', 'g'),
            '(^|[^\p{L}\p{N}_])(official|lyrics|lyric|video|audio|mv|hd|4k)([^\p{L}\p{N}_]|$)', '\1\3', 'g'),
            '(^|[^\p{L}\p{N}_])(official|lyrics|lyric|video|audio|mv|hd|4k)([^\p{L}\p{N}_]|$)', '\1\3', 'g'),
            '(^|[^\p{L}\p{N}_])(official|lyrics|lyric|video|audio|mv|hd|4k)([^\p{L}\p{N}_]|$)', '\1\3', 'g'),
          '\p{Nd}{4}', '', 'g'),
        '[^a-z0-9]+', ' ', 'g')) AS title_key
    FROM gated
),
first_key AS (
    SELECT * FROM keyed WHERE title_key <> ''
    QUALIFY row_number() OVER (PARTITION BY title_key ORDER BY source_rank, pos) = 1
),
first_id AS (
    SELECT * FROM first_key
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY source_rank, pos) = 1
),
per_source AS (
    SELECT source_rank, count(*) AS n FROM first_id GROUP BY source_rank
),
kept AS (
    SELECT source_rank FROM (
        SELECT source_rank, coalesce(sum(n) OVER (ORDER BY source_rank ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
        FROM per_source)
    WHERE before < 20000
)
SELECT video_id, 'https://www.vidhost.example/watch?v=' || video_id AS url, source_rank, pos
FROM first_id WHERE source_rank IN (SELECT source_rank FROM kept))) AS n
UNION ALL
SELECT 'known_ids', (SELECT count(*) FROM (WITH known_ids AS (
    SELECT DISTINCT split_part(regexp_replace(line, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), 'v=', -1) AS video_id
    FROM manifest_lines WHERE manifest = 'links' AND contains(line, 'v=')
),
meta AS (
    SELECT TRY(decode(content)) AS s FROM media_files WHERE suffix(file_name, '.info.json')
),
known_titles AS (
    SELECT CASE json_type(s, '$.title') WHEN 'VARCHAR' THEN json_extract_string(s, '$.title')
                                        WHEN 'NULL' THEN 'None'
                                        ELSE CAST(json_extract(s, '$.title') AS VARCHAR) END AS title
    FROM meta
    WHERE coalesce(TRY(json_valid(s) AND json_type(s) = 'OBJECT'), FALSE) AND json_exists(s, '$.title')
),
known_keys AS (
    SELECT DISTINCT trim(regexp_replace(
        regexp_replace(regexp_replace(regexp_replace(
          regexp_replace(lower(title), '\([^)\n]*\)|\[[^\]\n]*\]', '', 'g'),
          '(^|[^\p{L}\p{N}_])(official|lyrics|lyric|video|audio|mv|hd|4k)([^\p{L}\p{N}_]|$)', '\1\3', 'g'),
          '(^|[^\p{L}\p{N}_])(official|lyrics|lyric|video|audio|mv|hd|4k)([^\p{L}\p{N}_]|$)', '\1\3', 'g'),
          '(^|[^\p{L}\p{N}_])(official|lyrics|lyric|video|audio|mv|hd|4k)([^\p{L}\p{N}_]|$)', '\1\3', 'g'),
        '[^a-z0-9àáạảãâầấậẩẫăằắặẳẵèéẹẻẽêềếệểễìíịỉĩòóọỏõôồốộổỗơờớợởỡùúụủũưừứựửữỳýỵỷỹđ]+', ' ', 'g')) AS title_key FROM known_titles
) SELECT * FROM known_ids))
UNION ALL
SELECT 'known_keys', (SELECT count(*) FROM (WITH known_ids AS (
    SELECT DISTINCT split_part(regexp_replace(line, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), 'v=', -1) AS video_id
    FROM manifest_lines WHERE manifest = 'links' AND contains(line, 'v=')
),
meta AS (
    SELECT TRY(decode(content)) AS s FROM media_files WHERE suffix(file_name, '.info.json')
),
known_titles AS (
    SELECT CASE json_type(s, '$.title') WHEN 'VARCHAR' THEN json_extract_string(s, '$.title')
                                        WHEN 'NULL' THEN 'None'
                                        ELSE CAST(json_extract(s, '$.title') AS VARCHAR) END AS title
    FROM meta
    WHERE coalesce(TRY(json_valid(s) AND json_type(s) = 'OBJECT'), FALSE) AND json_exists(s, '$.title')
),
known_keys AS (
    SELECT DISTINCT trim(regexp_replace(
        regexp_replace(regexp_replace(regexp_replace(
          regexp_replace(lower(title), '\([^)\n]*\)|\[[^\]\n]*\]', '', 'g'),
          '(^|[^\p{L}\p{N}_])(official|lyrics|lyric|video|audio|mv|hd|4k)([^\p{L}\p{N}_]|$)', '\1\3', 'g'),
          '(^|[^\p{L}\p{N}_])(official|lyrics|lyric|video|audio|mv|hd|4k)([^\p{L}\p{N}_]|$)', '\1\3', 'g'),
          '(^|[^\p{L}\p{N}_])(official|lyrics|lyric|video|audio|mv|hd|4k)([^\p{L}\p{N}_]|$)', '\1\3', 'g'),
        '[^a-z0-9àáạảãâầấậẩẫăằắặẳẵèéẹẻẽêềếệểễìíịỉĩòóọỏõôồốộổỗơờớợởỡùúụủũưừứựửữỳýỵỷỹđ]+', ' ', 'g')) AS title_key FROM known_titles
) SELECT * FROM known_keys))
UNION ALL
SELECT 'links_added', (SELECT count(*) FROM (WITH RECURSIVE topic AS (
    SELECT * FROM (SELECT DISTINCT ON (source_rank, pos) * FROM listing_entries WHERE source_kind = 'topic_search')
    QUALIFY dense_rank() OVER (PARTITION BY source_rank ORDER BY pos) <= 50
),
cands AS (
    SELECT source_rank, pos, video_id,
      trim(regexp_replace(
        regexp_replace(regexp_replace(regexp_replace(
          regexp_replace(lower(title), '\([^)\n]*\)|\[[^\]\n]*\]', '', 'g'),
          '(^|[^\p{L}\p{N}_])(official|lyrics|lyric|video|audio|mv|hd|4k)([^\p{L}\p{N}_]|$)', '\1\3', 'g'),
          '(^|[^\p{L}\p{N}_])(official|lyrics|lyric|video|audio|mv|hd|4k)([^\p{L}\p{N}_]|$)', '\1\3', 'g'),
          '(^|[^\p{L}\p{N}_])(official|lyrics|lyric|video|audio|mv|hd|4k)([^\p{L}\p{N}_]|$)', '\1\3', 'g'),
        '[^a-z0-9àáạảãâầấậẩẫăằắặẳẵèéẹẻẽêềếệểễìíịỉĩòóọỏõôồốộổỗơờớợởỡùúụủũưừứựửữỳýỵỷỹđ]+', ' ', 'g')) AS title_key
    FROM topic
    WHERE video_id IS NOT NULL AND video_id <> '' AND title IS NOT NULL AND title <> ''
      AND NOT regexp_matches(lower(title), 'beat|instrumental|karaoke|reaction|teaser|trailer|behind the scenes|bts|choreography|dance|diary|kham pha|making of|tap tap|vlog|1 giờ|1 hour|compilation|cover|fanmade|full album|live|loosed|mashup|parody|playlist|remix|reverb|slowed')
      AND duration IS NOT NULL AND duration BETWEEN 150 AND 360 AND coalesce(view_count, 0) >= 30000
),
known_ids AS (
    SELECT DISTINCT split_part(regexp_replace(line, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), 'v=', -1) AS video_id
    FROM manifest_lines WHERE manifest = 'links' AND contains(line, 'v=')
),
meta AS (
    SELECT TRY(decode(content)) AS s FROM media_files WHERE suffix(file_name, '.info.json')
),
known_titles AS (
    SELECT CASE json_type(s, '$.title') WHEN 'VARCHAR' THEN json_extract_string(s, '$.title')
                                        WHEN 'NULL' THEN 'None'
                                        ELSE CAST(json_extract(s, '$.title') AS VARCHAR) END AS title
    FROM meta
    WHERE coalesce(TRY(json_valid(s) AND json_type(s) = 'OBJECT'), FALSE) AND json_exists(s, '$.title')
),
known_keys AS (
    SELECT DISTINCT trim(regexp_replace(
        regexp_replace(regexp_replace(regexp_replace(
          regexp_replace(lower(title), '\([^)\n]*\)|\[[^\]\n]*\]', '', 'g'),
          '(^|[^\p{L}\p{N}_])(official|lyrics|lyric|video|audio|mv|hd|4k)([^\p{L}\p{N}_]|$)', '\1\3', 'g'),
          '(^|[^\p{L}\p{N}_])(official|lyrics|lyric|video|audio|mv|hd|4k)([^\p{L}\p{N}_]|$)', '\1\3', 'g'),
          '(^|[^\p{L}\p{N}_])(official|lyrics|lyric|video|audio|mv|hd|4k)([^\p{L}\p{N}_]|$)', '\1\3', 'g'),
        '[^a-z0-9àáạảãâầấậẩẫăằắặẳẵèéẹẻẽêềếệểễìíịỉĩòóọỏõôồốộổỗơờớợởỡùúụủũưừứựửữỳýỵỷỹđ]+', ' ', 'g')) AS title_key FROM known_titles
),
fresh AS (
    SELECT * FROM cands
    WHERE length(title_key) >= 3
      AND video_id NOT IN (SELECT video_id FROM known_ids)
      AND title_key NOT IN (SELECT title_key FROM known_keys)
),
state(source_rank, pos, video_id, title_key, status) USING KEY (source_rank, pos) AS (
    SELECT source_rank, pos, video_id, title_key, 'open' FROM fresh
    UNION
    SELECT o.source_rank, o.pos, o.video_id, o.title_key,
           CASE WHEN w.source_rank IS NOT NULL THEN 'won' ELSE 'lost' END
    FROM (SELECT * FROM recurring.state WHERE status = 'open') o
    LEFT JOIN (
        SELECT * FROM (SELECT * FROM recurring.state WHERE status = 'open')
        QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY source_rank, pos) = 1
            AND row_number() OVER (PARTITION BY title_key ORDER BY source_rank, pos) = 1
    ) w ON o.source_rank = w.source_rank AND o.pos = w.pos
    WHERE EXISTS (SELECT 1 FROM state)
      AND (w.source_rank IS NOT NULL
           OR o.video_id IN (
               SELECT video_id FROM (SELECT * FROM recurring.state WHERE status = 'open')
               QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY source_rank, pos) = 1
                   AND row_number() OVER (PARTITION BY title_key ORDER BY source_rank, pos) = 1)
           OR o.title_key IN (
               SELECT title_key FROM (SELECT * FROM recurring.state WHERE status = 'open')
               QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY source_rank, pos) = 1
                   AND row_number() OVER (PARTITION BY title_key ORDER BY source_rank, pos) = 1))
)
SELECT video_id, title_key, source_rank, pos, 'https://www.vidhost.example/watch?v=' || video_id AS url
FROM state WHERE status = 'won'))
UNION ALL
SELECT 'audio_scanned', (SELECT count(*) FROM media_files WHERE suffix(file_name, '.mp3'))
UNION ALL
SELECT 'audio_kept', (SELECT count(*) FROM (WITH audio AS (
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
WHERE video_id IN (SELECT video_id FROM music) AND video_id IN (SELECT video_id FROM langs)))
UNION ALL
SELECT 'rows_exported', (SELECT count(*) FROM (WITH lines AS (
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
FROM rows))
