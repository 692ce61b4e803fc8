WITH r AS (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY msgid ORDER BY attempt) = 1)
SELECT msgid, source_id, sum(coalesce(value, 0)) OVER (PARTITION BY source_id ORDER BY msgid)::BIGINT AS sum FROM r
