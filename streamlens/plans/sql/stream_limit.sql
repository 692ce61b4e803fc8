SELECT post_id, received_at, text FROM posts ORDER BY received_at, post_id LIMIT 500000
