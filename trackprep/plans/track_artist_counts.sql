-- Tracks per artist, tracks listing the artist first, and mean popularity of its tracks.
WITH named AS (
    SELECT track_id, popularity, a.name AS artist, i = 1 AS main
    FROM (SELECT track_id, popularity, unnest(artists) AS a, generate_subscripts(artists, 1) AS i FROM tracks)
),
per_track AS (
    SELECT track_id, artist, bool_or(main) AS main, any_value(popularity) AS popularity
    FROM named WHERE artist IS NOT NULL GROUP BY track_id, artist
)
SELECT artist, count(*) AS n_tracks, count(*) FILTER (WHERE main) AS n_main, avg(popularity) AS mean_popularity
FROM per_track GROUP BY artist
