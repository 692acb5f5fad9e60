SELECT event_name, seq, event_timestamp, coalesce(user_id, '0') AS user_id, nullif(amount, 0) AS amount FROM activities
