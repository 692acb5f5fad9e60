WITH that_day AS (SELECT * FROM transactions WHERE event_date = DATE '2020-10-12')
SELECT 'active_users' AS measure, NULL AS currency_name, count(DISTINCT user_id)::DECIMAL(38, 8) AS value FROM that_day
UNION ALL
SELECT 'deposit_currencies', NULL, count(DISTINCT currency) FROM that_day WHERE event_name = 'deposit'
UNION ALL
SELECT 'withdrawal_currencies', NULL, count(DISTINCT currency) FROM that_day WHERE event_name = 'withdrawal'
UNION ALL
SELECT 'deposited', currency, sum(amount) FROM that_day WHERE event_name = 'deposit' GROUP BY currency
