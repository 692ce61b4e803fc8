WITH v AS (SELECT * FROM vehicles WHERE vehicle IS NOT NULL),
a AS (SELECT batch_id, 'slowest' AS kind, seq, vehicle, driver FROM v WHERE vehicle.max_speed IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY vehicle.max_speed, seq) = 1),
b AS (SELECT batch_id, 'fastest', seq, vehicle, driver FROM v WHERE vehicle.max_speed IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY vehicle.max_speed DESC, seq) = 1),
c AS (SELECT batch_id, 'least_efficient', seq, vehicle, driver FROM v WHERE vehicle.efficiency IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY vehicle.efficiency, seq) = 1),
d AS (SELECT batch_id, 'most_efficient', seq, vehicle, driver FROM v WHERE vehicle.efficiency IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY vehicle.efficiency DESC, seq) = 1)
SELECT * FROM a UNION ALL SELECT * FROM b UNION ALL SELECT * FROM c UNION ALL SELECT * FROM d
