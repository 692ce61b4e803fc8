WITH p AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1),
o AS (SELECT floor(epoch_us(ts) / 3000000)::BIGINT AS s, lower(unnest(hashtags)) AS hashtag FROM p WHERE hashtags IS NOT NULL),
w AS (SELECT s AS e, hashtag FROM o UNION ALL SELECT s + 1, hashtag FROM o UNION ALL SELECT s + 2, hashtag FROM o),
c AS (SELECT e, hashtag, count(*)::BIGINT AS count FROM w GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY e ORDER BY count DESC, hashtag) AS rank FROM c)
SELECT to_timestamp((e - 2) * 3) AS window_start, to_timestamp((e + 1) * 3) AS window_end, rank::INT AS rank, hashtag, count
FROM r WHERE rank <= 5
