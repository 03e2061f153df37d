-- Ten-bucket histograms of valence and energy, empty buckets included.
WITH v AS (
    SELECT 'valence' AS label, valence AS x FROM title_snapshot
    UNION ALL SELECT 'energy', energy FROM title_snapshot
),
b AS (SELECT label, CAST(least(floor(x * 10), 9) AS INTEGER) AS bucket FROM v WHERE x BETWEEN 0 AND 1),
grid AS (SELECT l.label, CAST(g.bucket AS INTEGER) AS bucket FROM (VALUES ('valence'), ('energy')) l(label),
         range(10) g(bucket))
SELECT grid.label, grid.bucket, grid.bucket / 10 AS lower, count(b.bucket) AS n
FROM grid LEFT JOIN b ON grid.label = b.label AND grid.bucket = b.bucket
GROUP BY grid.label, grid.bucket
