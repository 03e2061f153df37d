-- Link manifest of the first discovery pass, stated over the listing table.
-- Title key: RE2 has no look-behind, so the stop-word deletion keeps its delimiters and runs
-- three times to reach stop words that follow each other.
WITH rows AS (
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
FROM first_id WHERE source_rank IN (SELECT source_rank FROM kept)
