WITH RECURSIVE transfers AS (
    SELECT w.user_id AS payer, d.user_id AS payee
    FROM transactions w
    JOIN transactions d ON d.currency = w.currency AND d.amount = w.amount AND d.user_id <> w.user_id
        AND d.event_timestamp BETWEEN w.event_timestamp AND w.event_timestamp + INTERVAL 30 MINUTE
    WHERE w.event_name = 'withdrawal' AND d.event_name = 'deposit' AND w.amount > 0 AND w.currency NOT IN ('mxn', 'usd')
), links (user_id, partner) AS (
    SELECT payer, payee FROM transfers UNION SELECT payee, payer FROM transfers
), reached (user_id, other) AS (
    SELECT user_id, user_id FROM links
    UNION
    SELECT r.user_id, l.partner FROM reached r JOIN links l ON l.user_id = r.other
)
SELECT user_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY user_id
