-- Every work row, with the five features filled on pending rows from the latest stored reply.
WITH ok AS (
    SELECT requested_at, CAST(json_extract(body, '$.audio_features') AS JSON[]) AS arr FROM api_replies
    WHERE kind = 'audio_features' AND status = 200 AND coalesce(TRY(json_valid(body)), FALSE)
      AND json_type(body, '$.audio_features') = 'ARRAY'
),
flat AS (
    SELECT requested_at, i - 1 AS pos, arr[i] AS e FROM ok, range(1, len(arr) + 1) t(i)
),
feats AS (
    SELECT json_extract_string(e, '$.id') AS track_id,
           max({'t': requested_at, 'p': pos,
                'valence': TRY_CAST(json_extract_string(e, '$.valence') AS DOUBLE),
                'energy': TRY_CAST(json_extract_string(e, '$.energy') AS DOUBLE),
                'danceability': TRY_CAST(json_extract_string(e, '$.danceability') AS DOUBLE),
                'tempo': TRY_CAST(json_extract_string(e, '$.tempo') AS DOUBLE),
                'acousticness': TRY_CAST(json_extract_string(e, '$.acousticness') AS DOUBLE)}) AS f
    FROM flat
    WHERE e IS NOT NULL AND json_type(e) <> 'NULL' AND json_extract_string(e, '$.id') IS NOT NULL
    GROUP BY 1
)
SELECT w.video_id, w.raw_title, w.clean_title, w.uploader, w.lyric, w.track_id, w.track_name, w.track_artists,
  CASE WHEN p THEN f.f.valence ELSE w.valence END AS valence,
  CASE WHEN p THEN f.f.energy ELSE w.energy END AS energy,
  CASE WHEN p THEN f.f.danceability ELSE w.danceability END AS danceability,
  CASE WHEN p THEN f.f.tempo ELSE w.tempo END AS tempo,
  CASE WHEN p THEN f.f.acousticness ELSE w.acousticness END AS acousticness,
  w.saved_at
FROM (SELECT *, track_id IS NOT NULL AND track_id <> '' AND valence IS NULL AS pend FROM title_snapshot) w
LEFT JOIN feats f ON w.track_id = f.track_id
CROSS JOIN LATERAL (SELECT w.pend AND f.track_id IS NOT NULL AS p)
