WITH p AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1),
o AS (SELECT floor(epoch_us(ts) / 3000000)::BIGINT AS s, user_id FROM p),
w AS (SELECT s AS e, user_id FROM o UNION ALL SELECT s + 1, user_id FROM o UNION ALL SELECT s + 2, user_id FROM o)
SELECT to_timestamp((e - 2) * 3) AS window_start, to_timestamp((e + 1) * 3) AS window_end, user_id, count(*)::BIGINT AS count
FROM w GROUP BY ALL
