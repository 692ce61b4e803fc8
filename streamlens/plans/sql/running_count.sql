WITH p AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1),
s AS (SELECT post_id, received_at, list_filter(regexp_split_to_array(text, '[ \t\n\r\f]+'), lambda x: x <> '') AS a FROM p WHERE text IS NOT NULL),
w AS (SELECT post_id, received_at, unnest(range(len(a)))::INT AS pos, unnest(a) AS word FROM s)
SELECT post_id, pos, word, count(*) OVER (PARTITION BY word ORDER BY received_at, post_id, pos
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS count FROM w
