WITH r AS (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY msgid ORDER BY attempt) = 1), n AS (SELECT msgid, value, row_number() OVER (ORDER BY msgid) AS n FROM r), b AS (SELECT (n - 1) // 3 + 1 AS block, count(*) AS c, sum(coalesce(value, 0)) AS s FROM n GROUP BY ALL)
SELECT block::BIGINT AS block, (CASE WHEN s < 0 THEN -((-s) // 3) ELSE s // 3 END)::BIGINT AS avg FROM b WHERE c = 3
