WITH RECURSIVE r AS (
  SELECT msgid, source_id, counter, row_number() OVER (PARTITION BY source_id ORDER BY msgid) AS rn
  FROM (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY msgid ORDER BY attempt) = 1)),
s(source_id, rn, msgid, counter, before, after) AS (
  SELECT source_id, rn, msgid, counter, 0, CASE WHEN counter = 0 THEN 1 ELSE 0 END FROM r WHERE rn = 1
  UNION ALL
  SELECT r.source_id, r.rn, r.msgid, r.counter, s.after,
         CASE WHEN r.counter = s.after THEN s.after + 1 ELSE s.after END
  FROM s JOIN r ON r.source_id = s.source_id AND r.rn = s.rn + 1)
SELECT msgid, source_id, counter, before::BIGINT AS expected FROM s WHERE counter <> before
