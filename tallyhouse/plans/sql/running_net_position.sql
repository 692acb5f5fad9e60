SELECT event_name, id, user_id, currency, event_timestamp, signed_amount,
       sum(signed_amount) OVER (PARTITION BY user_id, currency ORDER BY event_timestamp, event_name, id) AS net_position
FROM transactions
WHERE tx_status = 'complete'
