-- Per video with title-cleaning replies: the cleaned text of the latest usable reply, or "".
WITH r AS (
    SELECT request_key,
           CASE WHEN status = 200 AND coalesce(TRY(json_valid(body)), FALSE)
                     AND json_type(body, '$.choices[0].message.content') = 'VARCHAR'
                THEN json_extract_string(body, '$.choices[0].message.content') END AS text,
           requested_at
    FROM api_replies WHERE kind = 'title_clean'
),
best AS (
    SELECT request_key, max({'u': text IS NOT NULL, 't': requested_at, 'x': text}) AS b FROM r GROUP BY request_key
)
SELECT request_key AS video_id,
       CASE WHEN b.u THEN regexp_replace(split_part(replace(replace(
                regexp_replace(b.x, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '"', ''), chr(39), ''), chr(10), 1),
                '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') ELSE '' END AS Clean_Title,
       CASE WHEN b.u THEN b.t END AS replied_at
FROM best
