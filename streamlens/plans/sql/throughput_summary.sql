WITH m AS (SELECT worker, metric, ts, value, lag(value IGNORE NULLS) OVER (PARTITION BY worker, metric ORDER BY ts, value) AS prev
           FROM worker_metrics WHERE metric IN ('acked', 'failed')),
d AS (SELECT worker, metric, ts, CASE WHEN prev IS NULL OR value < prev THEN value ELSE value - prev END AS delta,
      floor(epoch_us(ts) / 30000000)::BIGINT AS i FROM m),
per AS (SELECT i, trunc(coalesce(sum(CASE WHEN metric = 'acked' THEN delta END), 0))::BIGINT AS acked,
        trunc(coalesce(sum(CASE WHEN metric = 'failed' THEN delta END), 0))::BIGINT AS failed FROM d GROUP BY i),
lat AS (SELECT worker, ts, value AS lat FROM worker_metrics WHERE metric = 'complete_latency_ms' AND value IS NOT NULL),
wl AS (SELECT i, sum(lat * delta) AS wl, sum(delta) AS wa FROM d JOIN lat USING (worker, ts)
       WHERE metric = 'acked' AND delta IS NOT NULL GROUP BY i)
SELECT to_timestamp(i * 30) AS interval_start, acked, failed, acked / 30.0 AS acked_per_s,
  sum(acked) OVER (ORDER BY i)::BIGINT AS total_acked, sum(failed) OVER (ORDER BY i)::BIGINT AS total_failed,
  CASE WHEN wa <> 0 THEN wl / wa END AS mean_latency_ms FROM per LEFT JOIN wl USING (i)
