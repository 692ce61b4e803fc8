WITH b AS (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY batch_id, msgid ORDER BY attempt) = 1),
mn AS (SELECT batch_id, 'min' AS kind, msgid, source_id, value, ts FROM b WHERE value IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY value, msgid) = 1),
mx AS (SELECT batch_id, 'max' AS kind, msgid, source_id, value, ts FROM b WHERE value IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY value DESC, msgid) = 1)
SELECT * FROM mn UNION ALL SELECT * FROM mx
