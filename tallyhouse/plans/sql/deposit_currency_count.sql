SELECT count(DISTINCT currency) AS n_currencies
FROM activities
WHERE event_name = 'deposit' AND event_date = DATE '2020-10-12'
