WITH r AS (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY msgid ORDER BY attempt) = 1)
SELECT msgid, batch_id, attempt, ts, source_id, counter, value, shard FROM r
