-- Track-search text per work row.
SELECT video_id,
       coalesce(CASE WHEN clean_title IS NULL
                      OR regexp_replace(clean_title, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = ''
                     THEN raw_title ELSE clean_title END, '')
       || ' ' ||
       regexp_replace(replace(replace(coalesce(uploader, ''), 'Official', ''), 'Channel', ''),
                      '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS query
FROM title_snapshot
