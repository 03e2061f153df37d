-- Latest complete audio vector followed by the latest complete text vector.
WITH latest AS (
    SELECT video_id, encoder, vector FROM song_vectors
    QUALIFY row_number() OVER (PARTITION BY video_id, encoder ORDER BY made_at DESC) = 1
),
ok AS (SELECT * FROM latest WHERE vector IS NOT NULL AND len(vector) = 32 AND list_count(vector) = 32)
SELECT a.video_id, list_concat(a.vector, t.vector) AS features
FROM ok a JOIN ok t ON a.video_id = t.video_id AND a.encoder = 'audio' AND t.encoder = 'text'
