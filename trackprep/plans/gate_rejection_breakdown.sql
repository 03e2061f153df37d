-- Listing entries by the first gate check they fail, per source kind.
WITH rows AS (SELECT DISTINCT ON (source_rank, pos) * FROM listing_entries
              WHERE video_id IS NOT NULL AND video_id <> '' AND title IS NOT NULL)
SELECT source_kind,
       CASE WHEN title = '' THEN 'empty_title'
            WHEN regexp_matches(lower(title), '8d|beat|compilation|concert|cover|fanmade|full album|instrumental|karaoke|live|parody|playlist|reaction|remix|slowed|sped|stage|teaser|trailer') THEN 'keyword'
            WHEN duration IS NULL OR NOT (duration BETWEEN 150 AND 360) THEN 'duration'
            WHEN coalesce(view_count, 0) < 30000 THEN 'views'
            ELSE 'pass' END AS reason,
       count(*) AS n
FROM rows GROUP BY 1, 2
