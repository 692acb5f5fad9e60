SELECT user_id, max(event_timestamp) AS last_login, last(login_type ORDER BY event_timestamp, seq) AS login_type,
       count(*) AS n_logins
FROM logins
WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
GROUP BY user_id
