-- Video IDs of the non-blank manifest lines.
SELECT line_no, manifest,
       CASE WHEN manifest = 'links' THEN (CASE WHEN contains(s, 'v=') THEN split_part(s, 'v=', -1) ELSE s END)
            WHEN manifest = 'accepted' THEN replace(s, '.mp3', '') END AS video_id
FROM (SELECT line_no, manifest,
             regexp_replace(line, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS s
      FROM manifest_lines)
WHERE s <> ''
