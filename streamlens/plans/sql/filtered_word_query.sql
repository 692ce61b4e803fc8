WITH p AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1),
s AS (SELECT string_split(rtrim(text, ' '), ' ') AS a FROM p WHERE text IS NOT NULL AND rtrim(text, ' ') <> ''),
n AS (SELECT count(*) AS n_the FROM (SELECT upper(replace(unnest(a), 'ß', 'ss')) AS w FROM s) WHERE w = 'THE'),
rw AS (SELECT request_id, args FROM request_log WHERE kind = 'words'),
c AS (SELECT request_id, count(*) AS k FROM (SELECT request_id, unnest(string_split(rtrim(args, ' '), ' ')) AS w
      FROM rw WHERE args IS NOT NULL AND rtrim(args, ' ') <> '') WHERE w = 'THE' GROUP BY request_id)
SELECT rw.request_id, (coalesce(c.k, 0) * n.n_the)::BIGINT AS total FROM rw LEFT JOIN c USING (request_id), n
