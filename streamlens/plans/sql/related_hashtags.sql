WITH t AS (SELECT DISTINCT post_id, user_id, lower(tag) AS tag FROM (SELECT post_id, user_id, unnest(hashtags) AS tag FROM posts) WHERE tag IS NOT NULL),
p AS (SELECT a.tag AS hashtag, b.tag AS related, count(DISTINCT a.user_id) AS together FROM t a JOIN t b ON a.post_id = b.post_id AND a.tag <> b.tag GROUP BY ALL),
e AS (SELECT p.*, (SELECT count(DISTINCT user_id) FROM t WHERE tag = hashtag OR tag = related) AS either FROM p)
SELECT hashtag, (row_number() OVER (PARTITION BY hashtag ORDER BY together / either DESC, related))::INT AS rank, related, together, together / either AS score FROM e QUALIFY rank <= 10
