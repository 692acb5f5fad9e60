SELECT user_id, currency, min(event_timestamp) AS first_overdraft, count(*) AS n_overdrafts, min(held) AS lowest
FROM (SELECT *, sum(signed_amount) OVER (PARTITION BY user_id, currency
                                         ORDER BY event_timestamp, event_name, id) AS held
      FROM transactions WHERE tx_status = 'complete')
WHERE event_name = 'withdrawal' AND amount > 0 AND held < 0
GROUP BY user_id, currency
