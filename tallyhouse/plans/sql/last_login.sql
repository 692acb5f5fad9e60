SELECT user_id, max(event_timestamp) AS last_login FROM logins GROUP BY user_id
