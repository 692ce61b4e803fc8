SELECT user_id, count(DISTINCT follower_id)::BIGINT AS followers FROM follows GROUP BY user_id
