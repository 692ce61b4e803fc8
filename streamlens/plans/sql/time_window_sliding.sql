WITH p AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1),
o AS (SELECT floor(epoch_us(ts) / 3000000)::BIGINT AS s FROM (SELECT ts, unnest(hashtags) AS h FROM p WHERE hashtags IS NOT NULL)),
w AS (SELECT s AS e FROM o UNION ALL SELECT s + 1 FROM o)
SELECT to_timestamp((e - 1) * 3) AS window_start, to_timestamp((e + 1) * 3) AS window_end, count(*)::BIGINT AS count
FROM w GROUP BY e
