-- Entries and distinct videos per UTC day and source kind, stored copies once.
WITH rows AS (SELECT DISTINCT ON (source_rank, pos) * FROM listing_entries)
SELECT CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS day, source_kind, count(*) AS entries,
       count(DISTINCT CASE WHEN video_id <> '' THEN video_id END) AS distinct_videos
FROM rows GROUP BY 1, 2
