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
t AS (SELECT floor(epoch_us(ts) / 30000000)::BIGINT AS w, list_sort(list_distinct(list(tag))) AS tags FROM tag_events GROUP BY 1),
x AS (SELECT w, list_sort(list(text) FILTER (WHERE text IS NOT NULL)) AS texts, count(*) AS matches FROM m GROUP BY w)
SELECT to_timestamp(t.w * 30) AS window_start, tags, coalesce(texts, []::VARCHAR[]) AS texts,
  coalesce(matches, 0)::BIGINT AS matches FROM t LEFT JOIN x USING (w)
