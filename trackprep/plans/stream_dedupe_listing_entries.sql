-- Every distinct listing row, as the stream passes them on.
SELECT DISTINCT source_rank, source_kind, source_name, pos, fetched_at, video_id, title, duration, view_count, uploader
FROM listing_entries
