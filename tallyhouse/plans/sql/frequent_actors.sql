SELECT user_id, count(*) AS n_events
FROM activities
WHERE event_date <= DATE '2021-10-12'
GROUP BY user_id
HAVING n_events > 5
