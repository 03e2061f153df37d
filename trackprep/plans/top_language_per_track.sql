-- The highest-scoring language per scored track; among tied languages the largest code is named.
WITH one AS (SELECT DISTINCT ON (video_id) video_id, probs FROM lang_scores),
best AS (
    SELECT video_id,
           list_sort(list_transform(map_entries(probs), lambda e: {'p': e.value, 'k': e.key}), 'DESC')[1] AS b
    FROM one
)
SELECT video_id, b.k AS top_lang, b.p AS top_prob, coalesce(b.k = 'vi', FALSE) AS passes FROM best
