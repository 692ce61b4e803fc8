WITH m AS (SELECT *, floor(epoch_us(ts) / 30000000)::BIGINT AS i FROM worker_metrics),
s AS (SELECT i,
  trunc(coalesce(sum(CASE WHEN metric = 'cpu.user_ms' THEN coalesce(value, 0) END), 0))::BIGINT AS cpu_user_ms,
  trunc(coalesce(sum(CASE WHEN metric = 'cpu.sys_ms' THEN coalesce(value, 0) END), 0))::BIGINT AS cpu_sys_ms,
  trunc(coalesce(sum(CASE WHEN metric = 'gc.count' THEN coalesce(value, 0) END), 0))::BIGINT AS gc_count,
  trunc(coalesce(sum(CASE WHEN metric = 'gc.time_ms' THEN coalesce(value, 0) END), 0))::BIGINT AS gc_time_ms
  FROM m GROUP BY i),
hb AS (SELECT worker, epoch_us(ts) AS t_us, value FROM worker_metrics WHERE metric = 'memory.heap_used_bytes'),
ew AS (SELECT s.i, (s.i + 1) * 30000000 AS end_us, w.worker FROM s, (SELECT DISTINCT worker FROM hb) w),
lh AS (SELECT ew.i, ew.end_us, hb.t_us, hb.value FROM ew ASOF JOIN hb ON ew.worker = hb.worker AND ew.end_us > hb.t_us),
h AS (SELECT i, sum(value) AS heap FROM lh WHERE end_us - t_us < 20000000 GROUP BY i)
SELECT to_timestamp(i * 30) AS interval_start, cpu_user_ms, cpu_sys_ms, gc_count, gc_time_ms,
  trunc(coalesce(heap, 0))::BIGINT AS heap_bytes FROM s LEFT JOIN h USING (i)
