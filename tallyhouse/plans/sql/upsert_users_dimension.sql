SELECT user_id, NOT EXISTS (FROM stored_users s WHERE s.user_id = k.user_id) AS is_new FROM known_users k
