WITH b AS (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY batch_id, msgid ORDER BY attempt) = 1)
SELECT batch_id, count(*)::BIGINT AS rows, count(DISTINCT source_id)::BIGINT AS sources,
  CASE WHEN count(value) = 0 THEN NULL WHEN sum(value) < 0 THEN -((-sum(value)) // count(value))
       ELSE sum(value) // count(value) END::BIGINT AS avg
FROM b GROUP BY batch_id
