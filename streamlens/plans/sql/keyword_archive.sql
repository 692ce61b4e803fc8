WITH p AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1),
k AS (SELECT post_id, received_at, text FROM p WHERE lang = 'en' AND text IS NOT NULL AND len(list_filter(
        list_transform(regexp_split_to_array(text, '[ \t\n\r\f]+'), lambda x: regexp_replace(lower(x), '[^a-z]', '', 'g')),
        lambda x: x IN ('rain', 'music', 'coffee'))) > 0)
SELECT post_id, received_at, text || chr(10) || '||' || chr(10) AS record FROM k ORDER BY received_at, post_id LIMIT 500000
