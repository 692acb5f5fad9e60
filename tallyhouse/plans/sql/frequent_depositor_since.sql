SELECT user_id, min(event_timestamp) OVER own AS first_deposit, event_timestamp AS frequent_since, id AS deposit_id,
       count(*) OVER own AS n_deposits
FROM activities
WHERE event_name = 'deposit'
WINDOW own AS (PARTITION BY user_id)
QUALIFY row_number() OVER (own ORDER BY event_timestamp, id) = 6
