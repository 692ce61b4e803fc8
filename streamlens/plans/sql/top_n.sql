WITH b AS (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY batch_id, msgid ORDER BY attempt) = 1), c AS (SELECT batch_id, source_id, count(*) AS c FROM b GROUP BY ALL),
k AS (SELECT batch_id, source_id, sum(c) OVER (PARTITION BY source_id ORDER BY batch_id)::BIGINT AS count,
        CASE WHEN sum(c) OVER (PARTITION BY source_id ORDER BY batch_id) - c > 0
             THEN (sum(c) OVER (PARTITION BY source_id ORDER BY batch_id) - c)::BIGINT END AS prev_count FROM c),
l AS (SELECT source_id, arg_max(count, batch_id) AS count, max(batch_id) AS last_batch_id FROM k GROUP BY source_id)
SELECT row_number() OVER (ORDER BY count DESC, source_id)::INT AS rank, source_id, count, last_batch_id
FROM l ORDER BY count DESC, source_id LIMIT 10
