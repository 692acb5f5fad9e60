SELECT seq, load_date, user_id FROM raw_users QUALIFY seq = min(seq) OVER (PARTITION BY user_id)
