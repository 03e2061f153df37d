-- Linked videos missing their audio or metadata file.
WITH ids AS (
    SELECT DISTINCT CASE WHEN contains(s, 'v=') THEN split_part(s, 'v=', -1) ELSE s END AS video_id
    FROM (SELECT regexp_replace(line, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS s
          FROM manifest_lines WHERE manifest = 'links')
    WHERE s <> ''
),
files AS (SELECT file_name FROM media_files)
SELECT video_id,
       EXISTS (SELECT 1 FROM files WHERE file_name = video_id || '.mp3') AS has_audio,
       EXISTS (SELECT 1 FROM files WHERE file_name = video_id || '.info.json') AS has_metadata
FROM ids
WHERE NOT (EXISTS (SELECT 1 FROM files WHERE file_name = video_id || '.mp3')
           AND EXISTS (SELECT 1 FROM files WHERE file_name = video_id || '.info.json'))
