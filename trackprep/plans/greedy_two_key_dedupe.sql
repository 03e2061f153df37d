-- Listing candidates accepted in arrival order so that no two accepted rows share a video ID or
-- a title key.  Rounds over the accumulated state: an open row that is first among open rows
-- for both its ID and its key is accepted, and open rows sharing its ID or key are rejected.
WITH RECURSIVE rows AS (SELECT DISTINCT ON (source_rank, pos) * FROM listing_entries),
cands AS (
    SELECT source_rank, pos, video_id,
      trim(regexp_replace(
        regexp_replace(regexp_replace(regexp_replace(
          regexp_replace(lower(title), '\([^)\n]*\)|\[[^\]\n]*\]', '', 'g'),
          '(^|[^\p{L}\p{N}_])(official|lyrics|lyric|video|audio|mv|hd|4k)([^\p{L}\p{N}_]|$)', '\1\3', 'g'),
          '(^|[^\p{L}\p{N}_])(official|lyrics|lyric|video|audio|mv|hd|4k)([^\p{L}\p{N}_]|$)', '\1\3', 'g'),
          '(^|[^\p{L}\p{N}_])(official|lyrics|lyric|video|audio|mv|hd|4k)([^\p{L}\p{N}_]|$)', '\1\3', 'g'),
        '[^a-z0-9àáạảãâầấậẩẫăằắặẳẵèéẹẻẽêềếệểễìíịỉĩòóọỏõôồốộổỗơờớợởỡùúụủũưừứựửữỳýỵỷỹđ]+', ' ', 'g')) AS title_key
    FROM rows
    WHERE video_id IS NOT NULL AND video_id <> '' AND title IS NOT NULL AND title <> ''
      AND NOT regexp_matches(lower(title), 'beat|instrumental|karaoke|reaction|teaser|trailer|behind the scenes|bts|choreography|dance|diary|kham pha|making of|tap tap|vlog|1 giờ|1 hour|compilation|cover|fanmade|full album|live|loosed|mashup|parody|playlist|remix|reverb|slowed')
      AND duration IS NOT NULL AND duration BETWEEN 150 AND 360 AND coalesce(view_count, 0) >= 30000
),
state(source_rank, pos, video_id, title_key, status) USING KEY (source_rank, pos) AS (
    SELECT source_rank, pos, video_id, title_key, 'open' FROM cands WHERE length(title_key) >= 3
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
SELECT video_id, title_key, source_rank, pos FROM state WHERE status = 'won'
