SELECT currency, event_month, interface, tx_status, count(*) AS n_withdrawals, count(DISTINCT user_id) AS n_users,
       sum(amount) AS total_amount
FROM activities
WHERE event_name = 'withdrawal'
GROUP BY currency, CUBE (event_month, interface, tx_status)
