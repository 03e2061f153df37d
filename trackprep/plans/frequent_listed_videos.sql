-- Videos with more than 0.45% of the listing rows (stored copies once), with exact counts.
WITH rows AS (SELECT DISTINCT ON (source_rank, pos) video_id FROM listing_entries WHERE video_id IS NOT NULL AND video_id <> ''),
counts AS (SELECT video_id, count(*) AS n FROM rows GROUP BY video_id)
SELECT video_id, CAST(n AS DOUBLE) AS est_rows FROM counts WHERE n > 0.0045 * (SELECT count(*) FROM rows)
