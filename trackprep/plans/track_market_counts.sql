-- Tracks per market, plus tracks without any market under a null market.
SELECT market, count(DISTINCT track_id) AS n_tracks
FROM (SELECT track_id, unnest(markets) AS market FROM tracks)
WHERE market IS NOT NULL
GROUP BY market
UNION ALL
SELECT NULL AS market, count(*) AS n_tracks FROM tracks WHERE markets IS NULL OR len(markets) = 0
