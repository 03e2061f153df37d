-- A reason for every listing row; the second and later copies of an identical row are repeats.
SELECT source_rank, pos, video_id,
       CASE WHEN video_id IS NULL OR video_id = '' THEN 'missing_id'
            WHEN title IS NULL THEN 'missing_title'
            WHEN title = '' THEN 'empty_title'
            WHEN row_number() OVER (PARTITION BY source_rank, source_kind, source_name, pos, fetched_at, video_id,
                                    title, duration, view_count, uploader) > 1 THEN 'repeat'
            ELSE 'ok' END AS reason
FROM listing_entries
