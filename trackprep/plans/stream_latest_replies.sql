-- The latest successful reply per service request (ties: the larger body).
SELECT kind, request_key, max({'t': requested_at, 'b': body}).t AS requested_at, max({'t': requested_at, 'b': body}).b AS body
FROM api_replies WHERE status = 200 GROUP BY kind, request_key
