WITH p AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1),
pw AS (SELECT *, floor(epoch_us(ts) / 30000000)::BIGINT AS w FROM p),
tt AS (SELECT epoch_us(ts) AS t_us, arg_max(threshold, seq) AS threshold FROM thresholds WHERE threshold IS NOT NULL GROUP BY ts),
wins AS (SELECT DISTINCT w, (w + 1) * 30000000 AS end_us FROM pw),
thr AS (SELECT wins.w, coalesce(tt.threshold, 0) AS threshold FROM wins ASOF LEFT JOIN tt ON wins.end_us > tt.t_us)
SELECT post_id, to_timestamp(w * 30) AS window_start, friends_count, threshold::INT AS threshold
FROM pw JOIN thr USING (w) WHERE friends_count > threshold
