-- Videos listed under two or more sources.
WITH rows AS (SELECT DISTINCT ON (source_rank, pos) * FROM listing_entries WHERE video_id IS NOT NULL AND video_id <> '')
SELECT video_id, count(*) AS n_rows, count(DISTINCT source_rank) AS n_sources, count(DISTINCT title) AS n_titles,
       min(fetched_at) AS first_seen
FROM rows GROUP BY video_id HAVING count(DISTINCT source_rank) >= 2
