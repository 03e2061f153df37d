-- Per listing source: entries, valid rows, gate passes, first-seen title keys, distinct videos.
WITH rows AS (SELECT DISTINCT ON (source_rank, pos) * FROM listing_entries),
flagged AS (
    SELECT *,
      video_id IS NOT NULL AND video_id <> '' AND title IS NOT NULL AS valid,
      video_id IS NOT NULL AND video_id <> '' AND title IS NOT NULL AND title <> ''
        AND NOT regexp_matches(lower(title), '8d|beat|compilation|concert|cover|fanmade|full album|instrumental|karaoke|live|parody|playlist|reaction|remix|slowed|sped|stage|teaser|trailer')
        AND duration IS NOT NULL AND duration BETWEEN 150 AND 360 AND coalesce(view_count, 0) >= 30000 AS passed
    FROM rows
),
firsts AS (
    SELECT source_rank FROM (SELECT source_rank, pos, trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(title), '\([^)\n]*\)', '', 'g'), '\[[^\]\n]*\]', '', 'g'), '(^|[^\p{L}\p{N}_])(official|lyrics|lyric|video|audio|mv|hd|4k)([^\p{L}\p{N}_]|$)', '\1\3', 'g'), '(^|[^\p{L}\p{N}_])(official|lyrics|lyric|video|audio|mv|hd|4k)([^\p{L}\p{N}_]|$)', '\1\3', 'g'), '(^|[^\p{L}\p{N}_])(official|lyrics|lyric|video|audio|mv|hd|4k)([^\p{L}\p{N}_]|$)', '\1\3', 'g'), '\p{Nd}{4}', '', 'g'), '[^a-z0-9]+', ' ', 'g')) AS k FROM flagged WHERE passed)
    WHERE k <> '' QUALIFY row_number() OVER (PARTITION BY k ORDER BY source_rank, pos) = 1
),
new_keys AS (SELECT source_rank, count(*) AS new_keys FROM firsts GROUP BY source_rank)
SELECT f.source_rank, min(source_kind) AS source_kind, min(source_name) AS source_name, count(*) AS entries,
       count(*) FILTER (WHERE valid) AS valid, count(*) FILTER (WHERE passed) AS passed,
       coalesce(any_value(n.new_keys), 0) AS new_keys,
       count(DISTINCT CASE WHEN video_id <> '' THEN video_id END) AS distinct_videos
FROM flagged f LEFT JOIN new_keys n ON f.source_rank = n.source_rank
GROUP BY f.source_rank
