-- Per encoder: vector counts by defect, re-encoded videos and videos with a complete latest vector.
WITH per_video AS (
    SELECT encoder, video_id, count(*) AS n,
           count(*) FILTER (WHERE vector IS NULL) AS nulls,
           count(*) FILTER (WHERE vector IS NOT NULL AND len(vector) <> 32) AS wrong,
           arg_max(vector IS NOT NULL AND len(vector) = 32 AND list_count(vector) = 32, made_at) AS ok
    FROM song_vectors GROUP BY encoder, video_id
)
SELECT encoder, sum(n) AS rows, sum(nulls) AS null_vectors, sum(wrong) AS wrong_length, count(*) AS videos,
       count(*) FILTER (WHERE n > 1) AS reencoded, count(*) FILTER (WHERE ok) AS usable_latest
FROM per_video GROUP BY encoder
