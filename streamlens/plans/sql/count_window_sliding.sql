WITH r AS (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY msgid ORDER BY attempt) = 1), n AS (SELECT msgid, value, row_number() OVER (ORDER BY msgid) AS n FROM r), m AS (SELECT max(n) // 10 * 10 AS last FROM n),
e AS (SELECT n AS end_seq FROM n, m WHERE n % 10 = 0 AND n <= last)
SELECT end_seq, count(*)::BIGINT AS rows, sum(coalesce(value, 0))::BIGINT AS sum
FROM e JOIN n ON n.n BETWEEN end_seq - 29 AND end_seq GROUP BY end_seq
