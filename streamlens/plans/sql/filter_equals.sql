WITH p AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1),
s AS (SELECT post_id, string_split(rtrim(text, ' '), ' ') AS a FROM p WHERE text IS NOT NULL AND rtrim(text, ' ') <> ''),
w AS (SELECT post_id, unnest(range(len(a)))::INT AS pos, unnest(a) AS word FROM s)
SELECT post_id, pos, word FROM w WHERE word = 'the'
