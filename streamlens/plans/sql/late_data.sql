WITH r AS (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY msgid ORDER BY attempt) = 1), s AS (SELECT msgid, ts, max(ts) OVER (ORDER BY msgid ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM r)
SELECT msgid, ts, seen, floor((epoch_us(seen) - epoch_us(ts)) / 1000)::BIGINT AS behind_ms
FROM s WHERE epoch_us(seen) - epoch_us(ts) > 5000000
