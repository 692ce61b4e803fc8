WITH p AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1),
s AS (SELECT rtrim(text, ' ') AS t FROM p WHERE text IS NOT NULL),
wc AS (SELECT word, count(*)::BIGINT AS count FROM (SELECT unnest(string_split(t, ' ')) AS word FROM s WHERE t <> '') GROUP BY word),
rw AS (SELECT request_id, args FROM request_log WHERE kind = 'words'),
pieces AS (SELECT request_id, unnest(string_split(rtrim(args, ' '), ' ')) AS word FROM rw WHERE args IS NOT NULL AND rtrim(args, ' ') <> '')
SELECT DISTINCT request_id, word, count FROM pieces JOIN wc USING (word)
