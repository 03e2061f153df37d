-- Valence and energy of each video's latest work row holding both within [0, 1].
SELECT video_id, b.track_id AS track_id, b.valence AS valence_spotify, b.energy AS energy_spotify
FROM (
    SELECT video_id, max({'t': saved_at, 'track_id': track_id, 'valence': valence, 'energy': energy}) AS b
    FROM title_snapshot
    WHERE valence BETWEEN 0 AND 1 AND energy BETWEEN 0 AND 1
    GROUP BY video_id
)
