WITH p AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1)
SELECT post_id, text, friends_count FROM p WHERE text IS NOT NULL AND friends_count IS NOT NULL
