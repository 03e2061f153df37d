-- Video IDs joined through shared second-pass title keys, by smallest-label propagation to
-- a fixed point over the graph of videos and keys.
WITH RECURSIVE keyed AS (
    SELECT DISTINCT video_id,
      trim(regexp_replace(
        regexp_replace(regexp_replace(regexp_replace(
          regexp_replace(lower(title), '\([^)\n]*\)|\[[^\]\n]*\]', '', 'g'),
          '(^|[^\p{L}\p{N}_])(official|lyrics|lyric|video|audio|mv|hd|4k)([^\p{L}\p{N}_]|$)', '\1\3', 'g'),
          '(^|[^\p{L}\p{N}_])(official|lyrics|lyric|video|audio|mv|hd|4k)([^\p{L}\p{N}_]|$)', '\1\3', 'g'),
          '(^|[^\p{L}\p{N}_])(official|lyrics|lyric|video|audio|mv|hd|4k)([^\p{L}\p{N}_]|$)', '\1\3', 'g'),
        '[^a-z0-9àáạảãâầấậẩẫăằắặẳẵèéẹẻẽêềếệểễìíịỉĩòóọỏõôồốộổỗơờớợởỡùúụủũưừứựửữỳýỵỷỹđ]+', ' ', 'g')) AS title_key
    FROM listing_entries WHERE video_id IS NOT NULL AND video_id <> '' AND title IS NOT NULL
),
pairs AS (SELECT 'v:' || video_id AS v, 'k:' || title_key AS k FROM keyed WHERE length(title_key) >= 3),
edges AS (SELECT v AS src, k AS dst FROM pairs UNION SELECT k, v FROM pairs),
labels(node, label) USING KEY (node) AS (
    SELECT src, min(least(src, dst)) FROM edges GROUP BY src
    UNION
    SELECT e.src, min(w.label)
    FROM labels w
    JOIN edges e ON e.dst = w.node
    JOIN recurring.labels cur ON cur.node = e.src
    GROUP BY e.src, cur.label
    HAVING min(w.label) < cur.label
),
videos AS (SELECT substring(node, 3) AS video_id, label FROM labels WHERE node LIKE 'v:%'),
clusters AS (SELECT label, min(video_id) AS cluster_id, count(*) AS cluster_size FROM videos GROUP BY label)
SELECT v.video_id, c.cluster_id, c.cluster_size
FROM videos v JOIN clusters c ON v.label = c.label
WHERE c.cluster_size >= 2
