WITH r AS (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY msgid ORDER BY attempt) = 1), n AS (SELECT msgid, value, row_number() OVER (ORDER BY msgid) AS n FROM r), e AS (SELECT n AS end_seq FROM n WHERE n % 10 = 0),
a AS (SELECT end_seq, sum(coalesce(value, 0)) AS added FROM e JOIN n ON n.n BETWEEN end_seq - 9 AND end_seq GROUP BY end_seq),
x AS (SELECT end_seq, coalesce(sum(coalesce(value, 0)), 0) AS expired FROM e LEFT JOIN n ON n.n BETWEEN end_seq - 39 AND end_seq - 30 GROUP BY end_seq)
SELECT end_seq::BIGINT AS end_seq, added::BIGINT AS added, expired::BIGINT AS expired,
  sum(added - expired) OVER (ORDER BY end_seq)::BIGINT AS sum FROM a JOIN x USING (end_seq)
