WITH p AS (SELECT DISTINCT ON (post_id) post_id, received_at, regexp_replace(text, ' +$', '') AS text FROM posts WHERE text IS NOT NULL),
w AS (SELECT date_trunc('hour', received_at) AS batch_start, unnest(string_split(text, ' ')) AS word FROM p WHERE text <> ''),
a AS (SELECT batch_start, word, count(*) AS added FROM w GROUP BY ALL)
SELECT *, sum(added) OVER (PARTITION BY word ORDER BY batch_start)::BIGINT AS count FROM a
