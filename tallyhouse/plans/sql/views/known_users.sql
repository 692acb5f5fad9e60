SELECT user_id FROM (SELECT user_id FROM raw_users UNION SELECT user_id FROM stored_users) WHERE user_id IS NOT NULL
