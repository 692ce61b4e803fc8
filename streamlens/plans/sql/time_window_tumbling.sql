WITH p AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1),
o AS (SELECT ts, unnest(hashtags) AS h FROM p WHERE hashtags IS NOT NULL)
SELECT to_timestamp(floor(epoch_us(ts) / 3000000) * 3) AS window_start,
       to_timestamp(floor(epoch_us(ts) / 3000000) * 3 + 3) AS window_end, count(*)::BIGINT AS count
FROM o GROUP BY ALL
