WITH u AS (SELECT DISTINCT epoch_us(ts) // 300000000 AS w, user_id, lower(tag) AS hashtag FROM (SELECT ts, user_id, unnest(hashtags) AS tag FROM posts) WHERE tag IS NOT NULL),
a AS (SELECT w, hashtag, count(*) AS authors FROM u GROUP BY ALL),
h AS (SELECT a.w, a.hashtag, a.authors, coalesce(sum(b.authors), 0) AS past FROM a LEFT JOIN a b ON a.hashtag = b.hashtag AND b.w BETWEEN a.w - 12 AND a.w - 1 GROUP BY ALL)
SELECT make_timestamp(w * 300000000) AS window_start, (row_number() OVER (PARTITION BY w ORDER BY 12 * authors - past DESC, hashtag))::INT AS rank, hashtag, authors, past / 12 AS usual
FROM h WHERE 12 * authors > past AND w >= (SELECT min(epoch_us(ts) // 300000000) + 12 FROM posts) QUALIFY rank <= 10
