-- Replies per kind and status, with keys never answered with status 200.
WITH ok AS (SELECT DISTINCT kind, request_key FROM api_replies WHERE status = 200)
SELECT r.kind, r.status, count(*) AS replies, count(DISTINCT r.request_key) AS distinct_keys,
       count(DISTINCT CASE WHEN ok.request_key IS NULL THEN r.request_key END) AS never_ok
FROM api_replies r LEFT JOIN ok ON r.kind = ok.kind AND r.request_key = ok.request_key
GROUP BY r.kind, r.status
