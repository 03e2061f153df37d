-- Rows and pending rows per enrichment stage.
SELECT 'lyrics' AS stage, count(*) AS total, count(*) FILTER (WHERE lyric IS NULL OR length(lyric) <= 100) AS pending FROM title_snapshot
UNION ALL
SELECT 'track', count(*), count(*) FILTER (WHERE track_id IS NULL OR track_id = '') FROM title_snapshot
UNION ALL
SELECT 'features', count(*), count(*) FILTER (WHERE track_id IS NOT NULL AND track_id <> '' AND valence IS NULL) FROM title_snapshot
