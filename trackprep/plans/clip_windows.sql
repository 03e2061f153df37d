-- Seconds 60 to 90 of each clip when longer than 60 s, else the start; zero-padded to 30 s.
WITH parts AS (
    SELECT video_id, sample_rate AS r,
           CASE WHEN len(samples) > 60 * sample_rate THEN samples[60 * sample_rate + 1 : 90 * sample_rate]
                ELSE samples END AS part
    FROM clip_samples WHERE samples IS NOT NULL
)
SELECT video_id,
       list_concat(part, list_transform(range(greatest(30 * r - len(part), 0)), lambda x: CAST(0 AS FLOAT)))[1 : 30 * r] AS window
FROM parts
