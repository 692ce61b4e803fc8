WITH p AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1),
pw AS (SELECT *, floor(epoch_us(ts) / 30000000)::BIGINT AS w FROM p WHERE lang = 'en'),
tt AS (SELECT epoch_us(ts) AS t_us, arg_max(threshold, seq) AS threshold FROM thresholds WHERE threshold IS NOT NULL GROUP BY ts),
wins AS (SELECT DISTINCT w, (w + 1) * 30000000 AS end_us FROM pw),
thr AS (SELECT wins.w, coalesce(tt.threshold, 0) AS threshold FROM wins ASOF LEFT JOIN tt ON wins.end_us > tt.t_us),
q AS (SELECT pw.*, thr.threshold FROM pw JOIN thr USING (w) WHERE friends_count > threshold),
h AS (SELECT w, post_id, threshold, text, unnest(range(len(hashtags)))::INT AS pos, unnest(hashtags) AS hashtag
      FROM q WHERE hashtags IS NOT NULL),
tg AS (SELECT DISTINCT floor(epoch_us(ts) / 30000000)::BIGINT AS w, tag FROM tag_events),
m AS (SELECT h.*, tg.tag FROM h JOIN tg USING (w) WHERE contains(lower(hashtag), tag) OR contains(tag, lower(hashtag))),
inc AS (SELECT w, word, count(*) AS inc FROM (
          SELECT w, unnest(list_filter(list_transform(regexp_split_to_array(coalesce(text, ''), '[ \t\n\r\f]+'),
                 lambda x: regexp_replace(lower(x), '[^a-z]', '', 'g')), lambda x: x <> '')) AS word FROM m)
        WHERE word NOT IN ('a', 'an', 'and', 'are', 'as', 'at', 'be', 'by', 'for', 'from', 'in', 'is', 'it', 'of', 'on', 'or', 'that', 'the', 'this', 'to', 'was', 'with') GROUP BY ALL),
allts AS (SELECT ts FROM posts UNION ALL SELECT ts FROM tag_events UNION ALL SELECT ts FROM thresholds),
bounds AS (SELECT min(floor(epoch_us(ts) / 30000000))::BIGINT AS lo, max(floor(epoch_us(ts) / 30000000))::BIGINT AS hi FROM allts),
allw AS (SELECT unnest(range(lo, hi + 1)) AS w FROM bounds),
firsts AS (SELECT word, min(w) AS first FROM inc GROUP BY word),
grid AS (SELECT allw.w, firsts.word FROM allw JOIN firsts ON allw.w >= firsts.first),
c AS (SELECT g.w, g.word, sum(coalesce(i.inc, 0)) OVER (PARTITION BY g.word ORDER BY g.w) AS count
      FROM grid g LEFT JOIN inc i ON g.w = i.w AND g.word = i.word),
n AS (SELECT w, count(*) AS nw FROM c GROUP BY w),
r AS (SELECT c.*, row_number() OVER (PARTITION BY c.w ORDER BY count DESC, word) AS rank FROM c)
SELECT 'posts' AS sink, to_timestamp(w * 30) AS window_start, coalesce(text, '') || chr(10) || '||' || chr(10) AS value FROM m
UNION ALL
SELECT 'words', to_timestamp(w * 30), word FROM r JOIN n USING (w) WHERE rank <= nw // 2
