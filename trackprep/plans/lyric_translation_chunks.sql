-- The 4,500-character pieces of every lyric.
WITH rows AS (SELECT video_id, lyric, greatest(1, CAST(ceil(length(lyric) / 4500) AS INTEGER)) AS n_pieces
              FROM title_snapshot WHERE lyric IS NOT NULL)
SELECT video_id, CAST(i AS INTEGER) AS piece_no, substring(lyric, i * 4500 + 1, 4500) AS piece, n_pieces
FROM rows, range(n_pieces) t(i)
