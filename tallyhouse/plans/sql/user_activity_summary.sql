SELECT k.user_id,
       count(*) FILTER (event_name = 'deposit') AS n_deposits,
       count(*) FILTER (event_name = 'withdrawal') AS n_withdrawals,
       count(*) FILTER (event_name = 'login') AS n_logins,
       count(DISTINCT event_date) AS active_days,
       min(event_timestamp) FILTER (event_name = 'deposit') AS first_deposit,
       max(event_timestamp) FILTER (event_name = 'login') AS last_login,
       (SELECT t.currency FROM transactions t WHERE t.user_id = k.user_id
        GROUP BY t.currency ORDER BY count(*) DESC, t.currency LIMIT 1) AS main_currency
FROM known_users k LEFT JOIN activities a ON a.user_id = k.user_id
GROUP BY k.user_id
