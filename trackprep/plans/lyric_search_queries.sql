-- Two lyric-site search texts per work row, with their percent-encoded forms.
WITH cleaned AS (
    SELECT video_id,
      regexp_replace(regexp_replace(regexp_replace(coalesce(clean_title, ''), '\([^)\n]*\)|\[[^\]\n]*\]', '', 'g'),
                     '[^\p{L}\p{N}_\s\p{Z}\x{1c}-\x{1f}\x{85}]', '', 'g'),
                     '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS t,
      regexp_replace(regexp_replace(regexp_replace(coalesce(uploader, ''), '\([^)\n]*\)|\[[^\]\n]*\]', '', 'g'),
                     '[^\p{L}\p{N}_\s\p{Z}\x{1c}-\x{1f}\x{85}]', '', 'g'),
                     '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS u
    FROM title_snapshot
),
queries AS (
    SELECT video_id, 1 AS variant, t || ' ' || u AS query FROM cleaned WHERE t <> ''
    UNION ALL
    SELECT video_id, 2 AS variant, t AS query FROM cleaned WHERE t <> ''
)
SELECT video_id, variant, query, replace(url_encode(query), '%2F', '/') AS encoded FROM queries
