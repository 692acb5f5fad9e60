WITH logged_in AS (
    SELECT user_id, min(event_timestamp) AS first_login
    FROM logins WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY user_id
), deposited AS (
    SELECT *, (SELECT min(event_timestamp) FROM transactions t
               WHERE t.user_id = l.user_id AND event_name = 'deposit'
                 AND event_timestamp >= first_login) AS next_deposit
    FROM logged_in l
), withdrew AS (
    SELECT *, (SELECT min(event_timestamp) FROM transactions t
               WHERE t.user_id = d.user_id AND event_name = 'withdrawal'
                 AND event_timestamp >= next_deposit) AS next_withdrawal
    FROM deposited d
)
SELECT *, CASE WHEN next_deposit IS NULL THEN 'login' WHEN next_withdrawal IS NULL THEN 'deposit' ELSE 'withdrawal'
          END AS stage
FROM withdrew
