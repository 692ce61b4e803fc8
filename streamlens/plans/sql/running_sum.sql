WITH r AS (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY msgid ORDER BY attempt) = 1), s AS (SELECT msgid, value, sum(coalesce(value, 0)) OVER (ORDER BY msgid) AS sum FROM r)
SELECT msgid, value, sum::BIGINT AS sum, sum(sum) OVER (ORDER BY msgid)::BIGINT AS total FROM s
