SELECT id, user_id, event_timestamp, amount, currency, interface
FROM activities w
WHERE event_name = 'withdrawal' AND NOT EXISTS (
    FROM logins l
    WHERE l.user_id = w.user_id
      AND l.event_timestamp BETWEEN w.event_timestamp - INTERVAL 60 MINUTE AND w.event_timestamp)
