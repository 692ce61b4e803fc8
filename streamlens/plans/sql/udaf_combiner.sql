WITH r AS (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY msgid ORDER BY attempt) = 1)
SELECT source_id, sum(coalesce(value, 0))::BIGINT AS total FROM r GROUP BY source_id
