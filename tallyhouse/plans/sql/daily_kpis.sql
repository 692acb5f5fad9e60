SELECT event_date,
       count(*) FILTER (event_name = 'deposit') AS n_deposits,
       count(*) FILTER (event_name = 'withdrawal') AS n_withdrawals,
       count(*) FILTER (event_name = 'login') AS n_logins,
       count(DISTINCT user_id) FILTER (event_name <> 'login') AS active_users,
       count(DISTINCT user_id) FILTER (event_name = 'login') AS login_users,
       count(DISTINCT currency) FILTER (event_name = 'deposit') AS deposit_currencies,
       count(DISTINCT currency) FILTER (event_name = 'withdrawal') AS withdrawal_currencies
FROM activities
WHERE event_date IS NOT NULL
GROUP BY event_date
