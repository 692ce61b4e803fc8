WITH p AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1),
s AS (SELECT post_id, ts, list_filter(regexp_split_to_array(text, '[ \t\n\r\f]+'), lambda x: x <> '') AS a FROM p WHERE text IS NOT NULL),
w AS (SELECT post_id, ts, unnest(range(len(a)))::INT AS pos, regexp_replace(lower(unnest(a)), '[^a-z]', '', 'g') AS word FROM s),
ww AS (SELECT * FROM w WHERE word <> ''),
v AS (SELECT DISTINCT version, valid_from FROM blocklist),
wv AS (SELECT ww.*, v.version FROM ww ASOF LEFT JOIN v ON ww.ts >= v.valid_from),
bl AS (SELECT DISTINCT version, word FROM blocklist WHERE word IS NOT NULL),
kept AS (SELECT post_id, pos, word FROM wv WHERE NOT EXISTS (SELECT 1 FROM bl WHERE bl.version = wv.version AND bl.word = wv.word))
SELECT word, count(*)::BIGINT AS count FROM kept GROUP BY word
