WITH p AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1),
s AS (SELECT post_id, list_filter(regexp_split_to_array(text, '[ \t\n\r\f]+'), lambda x: x <> '') AS a FROM p WHERE text IS NOT NULL)
SELECT post_id, unnest(range(len(a)))::INT AS pos, unnest(a) || '!!!!!!' AS word FROM s
