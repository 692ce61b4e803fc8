WITH p AS (SELECT DISTINCT ON (post_id) post_id, ts, received_at, hashtags FROM posts),
u AS (SELECT date_trunc('hour', ts) AS hour_start, lower(tag) AS hashtag,
        greatest(date_trunc('hour', ts), date_trunc('hour', received_at)) + INTERVAL 1 HOUR AS published_at
      FROM (SELECT ts, received_at, unnest(hashtags) AS tag FROM p) WHERE tag IS NOT NULL),
c AS (SELECT hour_start, hashtag, published_at, count(*) AS change FROM u GROUP BY ALL)
SELECT *, sum(change) OVER (PARTITION BY hour_start, hashtag ORDER BY published_at)::BIGINT AS count FROM c
