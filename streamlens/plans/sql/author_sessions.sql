WITH p AS (SELECT DISTINCT ON (post_id) post_id, user_id, ts, repost_of, hashtags FROM posts),
m AS (SELECT *, CASE WHEN ts - lag(ts) OVER u <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens FROM p WINDOW u AS (PARTITION BY user_id ORDER BY ts, post_id)),
s AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY ts, post_id) AS nth FROM m),
t AS (SELECT user_id, nth, count(DISTINCT lower(tag)) AS hashtags FROM (SELECT user_id, nth, unnest(hashtags) AS tag FROM s) GROUP BY ALL)
SELECT s.user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS posts, count(repost_of) AS reposts, coalesce(any_value(t.hashtags), 0) AS hashtags
FROM s LEFT JOIN t ON s.user_id = t.user_id AND s.nth = t.nth GROUP BY s.user_id, s.nth
