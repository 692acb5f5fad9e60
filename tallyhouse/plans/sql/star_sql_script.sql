SELECT 1 AS statement_no, NULL::VARCHAR AS subject, count(DISTINCT user_id) AS n, NULL::TIMESTAMP AS last_login,
       NULL::DECIMAL(38, 8) AS total_amount
FROM transactions WHERE event_date = DATE '2020-02-10'
UNION ALL
SELECT 2, user_id, NULL, NULL, NULL
FROM (SELECT user_id FROM known_users EXCEPT SELECT user_id FROM activities WHERE event_name = 'deposit')
UNION ALL
SELECT 3, user_id, count(*), NULL, NULL
FROM activities WHERE event_date <= DATE '2021-10-12' GROUP BY user_id HAVING count(*) > 5
UNION ALL
SELECT 4, user_id, NULL, max(event_timestamp), NULL FROM logins GROUP BY user_id
UNION ALL
SELECT 5, user_id, count(*), NULL, NULL FROM logins WHERE year(event_date) = 2020 GROUP BY user_id
UNION ALL
SELECT DISTINCT if(event_name = 'deposit', 6, 7), currency, NULL, NULL, NULL
FROM transactions WHERE event_date = DATE '2020-10-12'
UNION ALL
SELECT 8, currency, NULL, NULL, sum(amount)
FROM transactions WHERE event_name = 'deposit' AND event_date = DATE '2020-10-12' GROUP BY currency
