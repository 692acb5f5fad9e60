SELECT w.id, w.user_id, w.currency, w.event_timestamp, w.amount, count(*) AS n_deposits,
       sum(d.amount) AS deposited_amount, max(d.event_timestamp) AS last_deposit
FROM transactions w
JOIN transactions d ON d.user_id = w.user_id AND d.currency = w.currency
    AND d.event_timestamp BETWEEN w.event_timestamp - INTERVAL 60 MINUTE AND w.event_timestamp
WHERE w.event_name = 'withdrawal' AND d.event_name = 'deposit'
GROUP BY ALL
