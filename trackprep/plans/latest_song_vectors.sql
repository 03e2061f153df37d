-- The latest vector per video and encoder.
SELECT video_id, encoder, made_at, vector FROM song_vectors
QUALIFY row_number() OVER (PARTITION BY video_id, encoder ORDER BY made_at DESC) = 1
