SELECT count(DISTINCT user_id) AS active_users FROM transactions WHERE event_date = DATE '2020-02-10'
