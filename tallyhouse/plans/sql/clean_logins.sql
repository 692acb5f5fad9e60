SELECT id, event_timestamp, user_id, login_type, event_name FROM logins
