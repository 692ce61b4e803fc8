WITH c AS (SELECT floor(epoch_us(ts) / 30000000)::BIGINT AS i, latency_ms AS l FROM request_log
           WHERE status = 'ok' AND latency_ms IS NOT NULL),
r AS (SELECT i, l, row_number() OVER (PARTITION BY i ORDER BY l) AS rn, count(*) OVER (PARTITION BY i) AS n FROM c),
a AS (SELECT i, count(*)::BIGINT AS requests, min(l) AS min_ms, max(l) AS max_ms, avg(l) AS mean_ms,
      stddev_pop(l) AS stddev_ms FROM c GROUP BY i),
q99 AS (SELECT i, l AS p99_ms FROM r WHERE rn = (n * 99 + 99) // 100),
q999 AS (SELECT i, l AS p999_ms FROM r WHERE rn = (n * 999 + 999) // 1000)
SELECT to_timestamp(i * 30) AS interval_start, requests, min_ms, max_ms, mean_ms, stddev_ms, p99_ms, p999_ms
FROM a JOIN q99 USING (i) JOIN q999 USING (i)
