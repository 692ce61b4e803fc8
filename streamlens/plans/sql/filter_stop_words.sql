WITH p AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1),
s AS (SELECT post_id, list_filter(regexp_split_to_array(text, '[ \t\n\r\f]+'), lambda x: x <> '') AS a FROM p WHERE text IS NOT NULL),
w AS (SELECT post_id, unnest(range(len(a)))::INT AS pos, regexp_replace(lower(unnest(a)), '[^a-z]', '', 'g') AS word FROM s)
SELECT post_id, pos, word FROM w
WHERE word <> '' AND word NOT IN ('a', 'an', 'and', 'are', 'as', 'at', 'be', 'by', 'for', 'from', 'in', 'is',
  'it', 'of', 'on', 'or', 'that', 'the', 'this', 'to', 'was', 'with')
