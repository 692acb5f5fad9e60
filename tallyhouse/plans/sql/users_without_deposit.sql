SELECT user_id FROM known_users EXCEPT SELECT user_id FROM activities WHERE event_name = 'deposit'
