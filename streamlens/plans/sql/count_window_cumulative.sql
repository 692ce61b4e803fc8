WITH r AS (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY msgid ORDER BY attempt) = 1), n AS (SELECT msgid, value, row_number() OVER (ORDER BY msgid) AS n FROM r), e AS (SELECT n AS end_seq FROM n WHERE n % 3 = 0),
w AS (SELECT end_seq, sum(coalesce(value, 0)) AS sum FROM e JOIN n ON n.n BETWEEN end_seq - 4 AND end_seq GROUP BY end_seq)
SELECT end_seq::BIGINT AS end_seq, sum::BIGINT AS sum, sum(sum) OVER (ORDER BY end_seq)::BIGINT AS total FROM w
