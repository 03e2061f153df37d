-- Entries and entries without an ID per UTC clock hour and source kind.
SELECT date_trunc('hour', fetched_at AT TIME ZONE 'UTC') AS window_start, source_kind,
       count(*) AS entries, count(*) FILTER (WHERE video_id IS NULL OR video_id = '') AS null_ids
FROM listing_entries GROUP BY 1, 2
