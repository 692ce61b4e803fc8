WITH r AS (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY msgid ORDER BY attempt) = 1), s AS (SELECT msgid, ts, value, max(ts) OVER (ORDER BY msgid ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM r),
k AS (SELECT ts, value, floor(epoch_us(ts) / 3000000)::BIGINT + 1 AS e1 FROM s WHERE seen IS NULL OR epoch_us(seen) - epoch_us(ts) <= 5000000),
w AS (SELECT e1 AS e, value FROM k UNION ALL SELECT e1 + 1, value FROM k WHERE (e1 + 1) * 3000000 - 5000000 <= epoch_us(ts))
SELECT to_timestamp(e * 3 - 5) AS window_start, to_timestamp(e * 3) AS window_end, count(*)::BIGINT AS rows,
  sum(coalesce(value, 0))::BIGINT AS sum FROM w GROUP BY e
