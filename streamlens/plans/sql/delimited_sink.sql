SELECT post_id,
  coalesce(post_id::VARCHAR, '') || '|' || coalesce(strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f'), '') || '|' ||
  coalesce(user_id::VARCHAR, '') || '|' || coalesce(lang, '') || '|' || coalesce(text, '') || chr(10) AS record
FROM posts
