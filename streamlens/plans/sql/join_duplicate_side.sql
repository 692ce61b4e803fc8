WITH RECURSIVE u AS (
  SELECT user_id, ts, 0 AS side, gender, NULL::INT AS age FROM genders
  UNION ALL
  SELECT user_id, ts, 1, NULL, age FROM ages),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, side, gender NULLS FIRST, age NULLS FIRST) AS rn
      FROM u),
s(user_id, rn, ts, side, p_side, p_ts, p_gender, p_age, x_side, x_ts, is_pair, j_gender, j_age, j_gts, j_ats, dup_pts) AS (
  SELECT user_id, rn, ts, side, side, ts, gender, age, NULL::INT, NULL::TIMESTAMPTZ, false,
         NULL::VARCHAR, NULL::INT, NULL::TIMESTAMPTZ, NULL::TIMESTAMPTZ, NULL::TIMESTAMPTZ
  FROM r WHERE rn = 1
  UNION ALL
  SELECT user_id, rn, ts, side,
         CASE WHEN l_side IS NULL THEN side WHEN l_side <> side THEN NULL ELSE l_side END,
         CASE WHEN l_side IS NULL THEN ts WHEN l_side <> side THEN NULL ELSE l_ts END,
         CASE WHEN l_side IS NULL THEN gender WHEN l_side <> side THEN NULL ELSE l_gender END,
         CASE WHEN l_side IS NULL THEN age WHEN l_side <> side THEN NULL ELSE l_age END,
         x_side, x_ts,
         coalesce(l_side <> side, false),
         CASE WHEN side = 0 THEN gender ELSE l_gender END,
         CASE WHEN side = 1 THEN age ELSE l_age END,
         CASE WHEN side = 0 THEN ts ELSE l_ts END,
         CASE WHEN side = 1 THEN ts ELSE l_ts END,
         CASE WHEN l_side = side THEN l_ts END
  FROM (SELECT r.user_id, r.rn, r.ts, r.side, r.gender, r.age,
               CASE WHEN r.ts - s.p_ts > INTERVAL 30 SECOND THEN s.p_side END AS x_side,
               CASE WHEN r.ts - s.p_ts > INTERVAL 30 SECOND THEN s.p_ts END AS x_ts,
               CASE WHEN r.ts - s.p_ts <= INTERVAL 30 SECOND THEN s.p_side END AS l_side,
               CASE WHEN r.ts - s.p_ts <= INTERVAL 30 SECOND THEN s.p_ts END AS l_ts,
               CASE WHEN r.ts - s.p_ts <= INTERVAL 30 SECOND THEN s.p_gender END AS l_gender,
               CASE WHEN r.ts - s.p_ts <= INTERVAL 30 SECOND THEN s.p_age END AS l_age
        FROM s JOIN r ON r.user_id = s.user_id AND r.rn = s.rn + 1) step)
SELECT CASE side WHEN 0 THEN 'genders' ELSE 'ages' END AS source, user_id, ts, dup_pts AS pending_ts
FROM s WHERE dup_pts IS NOT NULL
