WITH p AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1),
o AS (SELECT ts, lower(unnest(hashtags)) AS hashtag FROM p WHERE hashtags IS NOT NULL)
SELECT to_timestamp(floor(epoch_us(ts) / 60000000) * 60) AS slot_start, hashtag, count(*)::BIGINT AS count
FROM o GROUP BY ALL
