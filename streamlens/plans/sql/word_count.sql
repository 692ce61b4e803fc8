WITH p AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1),
s AS (SELECT rtrim(text, ' ') AS t FROM p WHERE text IS NOT NULL)
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(string_split(t, ' ')) AS word FROM s WHERE t <> '')
GROUP BY word
