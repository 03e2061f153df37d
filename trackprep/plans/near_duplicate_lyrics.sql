-- Pairs of different videos whose lyric word-3-gram sets have Jaccard similarity of at least
-- 0.8, compared exhaustively (the job reaches the same pairs through MinHash bands).
WITH words AS (
    SELECT video_id, list_filter(regexp_split_to_array(lower(lyric), '[\s\p{Z}\x{1c}-\x{1f}\x{85}]+'), lambda w: w <> '') AS w
    FROM title_snapshot WHERE length(lyric) > 100
),
sets AS (
    SELECT DISTINCT video_id,
           list_sort(list_distinct(list_transform(range(1, len(w) - 1), lambda i: array_to_string(w[i:i + 2], ' ')))) AS sh
    FROM words WHERE len(w) >= 3
),
pairs AS (
    SELECT a.video_id AS video_a, b.video_id AS video_b,
           len(list_intersect(a.sh, b.sh)) / len(list_distinct(list_concat(a.sh, b.sh))) AS jaccard
    FROM sets a JOIN sets b ON a.video_id < b.video_id
)
SELECT video_a, video_b, max(jaccard) AS jaccard FROM pairs WHERE jaccard >= 0.8 GROUP BY video_a, video_b
