WITH r AS (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY msgid ORDER BY attempt) = 1), s AS (SELECT min(ts) AS start FROM readings)
SELECT msgid, source_id, ts,
  floor((epoch_us(ts) - epoch_us(coalesce(lag(ts, 2) OVER (PARTITION BY source_id ORDER BY ts, msgid), start))) / 1000000)::BIGINT AS age_s
FROM r, s
