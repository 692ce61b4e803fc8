WITH r AS (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY msgid ORDER BY attempt) = 1), n AS (SELECT msgid, value, row_number() OVER (ORDER BY msgid) AS n FROM r), e AS (SELECT n AS end_seq FROM n WHERE n % 10 = 0),
w AS (SELECT end_seq, sum(coalesce(value, 0)) AS s FROM e JOIN n ON n.n BETWEEN end_seq - 29 AND end_seq GROUP BY end_seq),
b AS (SELECT (end_seq // 10 - 1) // 3 + 1 AS block, count(*) AS c, sum(s) AS s FROM w GROUP BY ALL)
SELECT block::BIGINT AS block, (CASE WHEN s < 0 THEN -((-s) // 3) ELSE s // 3 END)::BIGINT AS avg FROM b WHERE c = 3
