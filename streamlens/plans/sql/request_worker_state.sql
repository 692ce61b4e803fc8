WITH m AS (SELECT worker, metric, ts, max(value) AS value FROM worker_metrics WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY ALL),
l AS (SELECT r.request_id, m.metric, CASE WHEN r.ts - m.ts < INTERVAL 20 SECOND THEN m.value END AS value FROM request_log r JOIN m ON m.worker = r.worker AND m.ts <= r.ts
      QUALIFY row_number() OVER (PARTITION BY r.request_id, m.metric ORDER BY m.ts DESC) = 1)
SELECT r.request_id, r.status, r.latency_ms, max(value) FILTER (metric = 'memory.heap_used_bytes') AS heap_bytes, max(value) FILTER (metric = 'gc.time_ms') AS gc_time_ms,
  max(value) FILTER (metric = 'cpu.user_ms') AS cpu_user_ms, max(value) FILTER (metric = 'cpu.sys_ms') AS cpu_sys_ms, max(value) FILTER (metric = 'complete_latency_ms') AS complete_latency_ms
FROM request_log r LEFT JOIN l USING (request_id) GROUP BY r.request_id, r.status, r.latency_ms
