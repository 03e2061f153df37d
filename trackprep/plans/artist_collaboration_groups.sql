-- Artists joined through shared tracks, by iterating smallest-label propagation to a fixed
-- point over the artist graph.
WITH RECURSIVE pairs AS (
    SELECT DISTINCT t.track_id, a.name AS artist
    FROM tracks t, unnest(t.artists) AS u(a)
    WHERE a.name IS NOT NULL
),
edges AS (
    SELECT DISTINCT x.artist AS src, y.artist AS dst
    FROM pairs x JOIN pairs y ON x.track_id = y.track_id AND x.artist <> y.artist
),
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
sizes AS (SELECT label, count(*) AS n FROM labels GROUP BY label)
SELECT node AS artist, labels.label AS group_id, n AS group_size
FROM labels JOIN sizes ON labels.label = sizes.label
WHERE n >= 2
