WITH r AS (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY msgid ORDER BY attempt) = 1), t AS (SELECT source_id, count(*)::BIGINT AS count FROM r GROUP BY source_id)
SELECT row_number() OVER (ORDER BY count DESC, source_id)::INT AS rank, source_id, count
FROM t ORDER BY count DESC, source_id LIMIT 10
