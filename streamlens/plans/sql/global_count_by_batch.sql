WITH c AS (SELECT batch_id, count(DISTINCT msgid)::BIGINT AS count FROM readings GROUP BY batch_id)
SELECT batch_id, count, sum(count) OVER (ORDER BY batch_id)::BIGINT AS total FROM c
