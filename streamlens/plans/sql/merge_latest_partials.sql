WITH r AS (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY msgid ORDER BY attempt) = 1)
SELECT msgid, source_id, shard,
  count(*) OVER (PARTITION BY source_id, shard ORDER BY msgid)::BIGINT AS partial,
  count(*) OVER (PARTITION BY source_id ORDER BY msgid)::BIGINT AS count FROM r
