WITH b AS (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY batch_id, msgid ORDER BY attempt) = 1), c AS (SELECT batch_id, source_id, count(*) AS c FROM b GROUP BY ALL),
k AS (SELECT batch_id, source_id, sum(c) OVER (PARTITION BY source_id ORDER BY batch_id)::BIGINT AS count,
        CASE WHEN sum(c) OVER (PARTITION BY source_id ORDER BY batch_id) - c > 0
             THEN (sum(c) OVER (PARTITION BY source_id ORDER BY batch_id) - c)::BIGINT END AS prev_count FROM c),
d AS (SELECT batch_id, source_id, count // 10 AS bucket, 1 AS delta FROM k WHERE prev_count IS NULL OR count // 10 <> prev_count // 10
      UNION ALL
      SELECT batch_id, source_id, prev_count // 10, -1 FROM k WHERE prev_count IS NOT NULL AND count // 10 <> prev_count // 10)
SELECT batch_id, source_id, bucket::BIGINT AS bucket, delta::INT AS delta FROM d
