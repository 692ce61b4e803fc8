SELECT 'posts' AS source, ts, NULL::BIGINT AS seq, NULL::VARCHAR AS tag, NULL::INT AS threshold, post_id, user_id, lang,
  text, friends_count, hashtags FROM posts
UNION ALL
SELECT 'tags', ts, seq, tag, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM tag_events
UNION ALL
SELECT 'thresholds', ts, seq, NULL, threshold, NULL, NULL, NULL, NULL, NULL, NULL FROM thresholds
