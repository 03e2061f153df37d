-- Tracks for work rows without one, from the first item of the latest search reply for their query.
WITH rows AS (
    SELECT video_id, track_id, track_name, track_artists,
      coalesce(CASE WHEN clean_title IS NULL
                     OR regexp_replace(clean_title, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = ''
                    THEN raw_title ELSE clean_title END, '')
      || ' ' ||
      regexp_replace(replace(replace(coalesce(uploader, ''), 'Official', ''), 'Channel', ''),
                     '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS query
    FROM title_snapshot WHERE track_id IS NULL OR track_id = ''
),
latest AS (
    SELECT request_key AS query, max({'t': requested_at, 'b': body}).b AS body
    FROM api_replies WHERE kind = 'track_search' AND status = 200 GROUP BY request_key
),
found AS (
    SELECT query,
      CASE WHEN coalesce(TRY(json_valid(body)), FALSE) AND json_type(body, '$.tracks.items') = 'ARRAY'
           THEN CAST(json_extract(body, '$.tracks.items') AS JSON[])[1] END AS e
    FROM latest
),
hits AS (
    SELECT query, json_extract_string(e, '$.id') AS id, json_extract_string(e, '$.name') AS name,
      CASE WHEN json_type(e, '$.artists') <> 'ARRAY'
             OR list_contains(list_transform(CAST(json_extract(e, '$.artists') AS JSON[]),
                                             lambda a: json_extract_string(a, '$.name') IS NULL), TRUE)
           THEN ''
           ELSE array_to_string(list_transform(CAST(json_extract(e, '$.artists') AS JSON[]),
                                               lambda a: json_extract_string(a, '$.name')), ', ') END AS artists
    FROM found WHERE e IS NOT NULL
)
SELECT r.video_id, r.query,
  CASE WHEN h.id IS NOT NULL THEN h.id ELSE r.track_id END AS track_id,
  CASE WHEN h.id IS NOT NULL THEN h.name ELSE r.track_name END AS track_name,
  CASE WHEN h.id IS NOT NULL THEN h.artists ELSE r.track_artists END AS track_artists
FROM rows r LEFT JOIN hits h ON r.query = h.query
