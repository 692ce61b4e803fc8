WITH rq AS (SELECT request_id, args AS url FROM request_log WHERE kind = 'reach'),
pu AS (SELECT DISTINCT url, user_id FROM (SELECT user_id, unnest(urls) AS url FROM posts WHERE urls IS NOT NULL))
SELECT rq.request_id, rq.url, pu.user_id FROM rq LEFT JOIN pu ON rq.url = pu.url
