-- One row per returned track of each successful track-search reply.
WITH ok AS (
    SELECT request_key, requested_at, body FROM api_replies
    WHERE kind = 'track_search' AND status = 200 AND coalesce(TRY(json_valid(body)), FALSE)
      AND json_type(body, '$.tracks.items') = 'ARRAY'
),
items AS (
    SELECT request_key, requested_at, CAST(json_extract(body, '$.tracks.items') AS JSON[]) AS arr FROM ok
),
flat AS (
    SELECT request_key, requested_at, CAST(i - 1 AS INTEGER) AS item_pos, arr[i] AS e
    FROM items, range(1, len(arr) + 1) t(i)
)
SELECT request_key, requested_at, item_pos,
       json_extract_string(e, '$.id') AS track_id,
       json_extract_string(e, '$.name') AS name,
       list_transform(CAST(json_extract(e, '$.artists') AS JSON[]), lambda a: json_extract_string(a, '$.name')) AS artists,
       TRY_CAST(json_extract_string(e, '$.popularity') AS INTEGER) AS popularity
FROM flat
