WITH p AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1),
s AS (SELECT post_id, text FROM p WHERE text IS NOT NULL),
m AS (
  SELECT 'keep' AS mode, post_id, string_split(text, ' ') AS a FROM s
  UNION ALL
  SELECT 'trim_trailing', post_id, CASE WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(text, ' '), ' ') END FROM s
  UNION ALL
  SELECT 'drop', post_id, list_filter(string_split(text, ' '), lambda x: x <> '') FROM s)
SELECT mode, post_id, unnest(range(len(a)))::INT AS pos, unnest(a) AS word FROM m
