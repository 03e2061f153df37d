-- Second-pass title keys listed under two or more video IDs.
WITH keyed AS (
    SELECT video_id, view_count,
      trim(regexp_replace(
        regexp_replace(regexp_replace(regexp_replace(
          regexp_replace(lower(title), '\([^)\n]*\)|\[[^\]\n]*\]', '', 'g'),
          '(^|[^\p{L}\p{N}_])(official|lyrics|lyric|video|audio|mv|hd|4k)([^\p{L}\p{N}_]|$)', '\1\3', 'g'),
          '(^|[^\p{L}\p{N}_])(official|lyrics|lyric|video|audio|mv|hd|4k)([^\p{L}\p{N}_]|$)', '\1\3', 'g'),
          '(^|[^\p{L}\p{N}_])(official|lyrics|lyric|video|audio|mv|hd|4k)([^\p{L}\p{N}_]|$)', '\1\3', 'g'),
        '[^a-z0-9àáạảãâầấậẩẫăằắặẳẵèéẹẻẽêềếệểễìíịỉĩòóọỏõôồốộổỗơờớợởỡùúụủũưừứựửữỳýỵỷỹđ]+', ' ', 'g')) AS title_key
    FROM listing_entries WHERE video_id IS NOT NULL AND video_id <> '' AND title IS NOT NULL
)
SELECT title_key, count(DISTINCT video_id) AS n_videos, list_sort(list(DISTINCT video_id)) AS video_ids,
       max(view_count) AS max_views
FROM keyed WHERE length(title_key) >= 3
GROUP BY title_key HAVING count(DISTINCT video_id) >= 2
