WITH p AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1)
SELECT post_id, unnest(range(len(hashtags)))::INT AS pos, unnest(hashtags) AS hashtag FROM p WHERE hashtags IS NOT NULL
