WITH marked AS (
    SELECT *, event_timestamp > INTERVAL 30 MINUTE
                  + lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp) AS after_pause
    FROM activities WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
)
SELECT user_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
       count(*) FILTER (event_name = 'login') AS n_logins,
       count(*) FILTER (event_name = 'deposit') AS n_deposits,
       count(*) FILTER (event_name = 'withdrawal') AS n_withdrawals
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY event_timestamp) AS pauses
      FROM marked)
GROUP BY user_id, pauses
