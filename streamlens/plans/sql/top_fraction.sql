WITH p AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1),
s AS (SELECT ts, list_filter(regexp_split_to_array(text, '[ \t\n\r\f]+'), lambda x: x <> '') AS a FROM p WHERE text IS NOT NULL),
ws AS (SELECT floor(epoch_us(ts) / 30000000)::BIGINT AS w, regexp_replace(lower(unnest(a)), '[^a-z]', '', 'g') AS word FROM s),
inc AS (SELECT w, word, count(*) AS inc FROM ws WHERE word <> '' AND word NOT IN ('a', 'an', 'and', 'are', 'as', 'at', 'be', 'by', 'for', 'from', 'in', 'is', 'it', 'of', 'on', 'or', 'that', 'the', 'this', 'to', 'was', 'with') GROUP BY ALL),
bounds AS (SELECT min(floor(epoch_us(ts) / 30000000))::BIGINT AS lo, max(floor(epoch_us(ts) / 30000000))::BIGINT AS hi FROM p),
allw AS (SELECT unnest(range(lo, hi + 1)) AS w FROM bounds),
firsts AS (SELECT word, min(w) AS first FROM inc GROUP BY word),
grid AS (SELECT allw.w, firsts.word FROM allw JOIN firsts ON allw.w >= firsts.first),
c AS (SELECT g.w, g.word, sum(coalesce(i.inc, 0)) OVER (PARTITION BY g.word ORDER BY g.w) AS count
      FROM grid g LEFT JOIN inc i ON g.w = i.w AND g.word = i.word),
n AS (SELECT w, count(*) AS nw FROM c GROUP BY w),
r AS (SELECT c.*, row_number() OVER (PARTITION BY c.w ORDER BY count DESC, word) AS rank FROM c)
SELECT to_timestamp(w * 30) AS window_start, word, count::BIGINT AS count, rank::INT AS rank
FROM r JOIN n USING (w) WHERE rank <= nw // 2
