SELECT count(DISTINCT currency) AS n_currencies
FROM activities
WHERE event_name = 'withdrawal' AND event_date = DATE '2020-10-12'
