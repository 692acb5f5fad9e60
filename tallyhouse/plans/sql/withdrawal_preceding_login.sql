SELECT w.id, w.user_id, w.event_timestamp, w.interface, l.login_timestamp, l.login_type
FROM (SELECT * FROM activities WHERE event_name = 'withdrawal') w
ASOF LEFT JOIN (SELECT user_id, event_timestamp AS login_timestamp, arg_max(login_type, seq) AS login_type
                FROM logins WHERE event_timestamp IS NOT NULL GROUP BY user_id, event_timestamp) l
    ON l.user_id = w.user_id AND w.event_timestamp >= l.login_timestamp
