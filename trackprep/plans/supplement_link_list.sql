-- Top-up links from topic searches: candidates whose ID and title key are not held yet,
-- accepted in arrival order with the two-key rule (rounds over the accumulated state).
WITH RECURSIVE topic AS (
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
FROM state WHERE status = 'won'
