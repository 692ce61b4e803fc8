WITH p AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1)
SELECT post_id, text || chr(10) || '||' || chr(10) AS record FROM p
