WITH rq AS (SELECT request_id, args AS url FROM request_log WHERE kind = 'reach'),
pu AS (SELECT DISTINCT url, user_id FROM (SELECT user_id, unnest(urls) AS url FROM posts WHERE urls IS NOT NULL)),
f AS (SELECT DISTINCT user_id, follower_id FROM follows),
r AS (SELECT url, count(DISTINCT follower_id) AS reach FROM pu JOIN f USING (user_id) GROUP BY url)
SELECT rq.request_id, rq.url, coalesce(r.reach, 0)::BIGINT AS reach FROM rq LEFT JOIN r ON rq.url = r.url
