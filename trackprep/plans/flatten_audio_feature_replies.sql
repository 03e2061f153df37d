-- One row per non-null element with an ID of each successful audio-features reply.
WITH ok AS (
    SELECT request_key, requested_at, body FROM api_replies
    WHERE kind = 'audio_features' AND status = 200 AND coalesce(TRY(json_valid(body)), FALSE)
      AND json_type(body, '$.audio_features') = 'ARRAY'
),
items AS (
    SELECT request_key, requested_at, CAST(json_extract(body, '$.audio_features') AS JSON[]) AS arr FROM ok
),
flat AS (
    SELECT request_key, requested_at, CAST(i - 1 AS INTEGER) AS element_pos, arr[i] AS e
    FROM items, range(1, len(arr) + 1) t(i)
)
SELECT request_key, requested_at, element_pos, json_extract_string(e, '$.id') AS track_id,
       TRY_CAST(json_extract_string(e, '$.valence') AS DOUBLE) AS valence,
       TRY_CAST(json_extract_string(e, '$.energy') AS DOUBLE) AS energy,
       TRY_CAST(json_extract_string(e, '$.danceability') AS DOUBLE) AS danceability,
       TRY_CAST(json_extract_string(e, '$.tempo') AS DOUBLE) AS tempo,
       TRY_CAST(json_extract_string(e, '$.acousticness') AS DOUBLE) AS acousticness
FROM flat
WHERE e IS NOT NULL AND json_type(e) <> 'NULL' AND json_extract_string(e, '$.id') IS NOT NULL
