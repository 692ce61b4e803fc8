WITH RECURSIVE p AS (SELECT DISTINCT ON (post_id) post_id, user_id, ts, repost_of FROM posts),
walk AS (
  SELECT post_id, user_id, ts, repost_of AS up, 1 AS steps FROM p WHERE repost_of IS NOT NULL
  UNION ALL
  SELECT w.post_id, w.user_id, w.ts, p.repost_of, w.steps + 1 FROM walk w JOIN p ON p.post_id = w.up
  WHERE p.repost_of IS NOT NULL AND w.steps < (SELECT count(*) FROM p)),
ended AS (SELECT w.* FROM walk w LEFT JOIN p ON p.post_id = w.up WHERE p.repost_of IS NULL)
SELECT up AS root_id, any_value(p.user_id) AS root_user_id, count(*) AS reposts, count(DISTINCT e.user_id) AS users, max(steps)::INT AS depth, max(e.ts) AS last_ts
FROM ended e LEFT JOIN p ON p.post_id = e.up GROUP BY up
