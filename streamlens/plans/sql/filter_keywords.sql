WITH p AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1),
s AS (SELECT post_id, list_sort(list_distinct(list_filter(list_transform(
        regexp_split_to_array(coalesce(text, ''), '[ \t\n\r\f]+'), lambda x: regexp_replace(lower(x), '[^a-z]', '', 'g')),
        lambda x: x IN ('rain', 'music', 'coffee')))) AS matched FROM p)
SELECT post_id, matched FROM s WHERE len(matched) > 0
