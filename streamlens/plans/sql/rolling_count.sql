WITH p AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1),
o AS (SELECT floor(epoch_us(ts) / 60000000)::BIGINT AS s, lower(unnest(hashtags)) AS h FROM p WHERE hashtags IS NOT NULL),
sc AS (SELECT s, h, count(*) AS c FROM o GROUP BY ALL),
b AS (SELECT min(s) AS lo, max(s) AS hi FROM sc),
ends AS (SELECT unnest(range(lo, hi + 1)) AS e FROM b),
win AS (SELECT e, h, sum(c) AS cnt FROM ends JOIN sc ON sc.s BETWEEN e - 4 AND e GROUP BY ALL),
zero AS (SELECT w.e + 1 AS e, w.h, 0 AS cnt FROM win w JOIN ends x ON x.e = w.e + 1
         WHERE NOT EXISTS (SELECT 1 FROM win y WHERE y.e = w.e + 1 AND y.h = w.h)),
allr AS (SELECT * FROM win UNION ALL SELECT * FROM zero)
SELECT to_timestamp((e + 1) * 60) AS window_end, h AS hashtag, cnt::BIGINT AS count,
  least(300, (e + 1 - lo) * 60)::BIGINT AS span_s FROM allr, b
