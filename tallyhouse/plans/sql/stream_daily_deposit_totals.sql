SELECT event_date, currency AS currency_name, count(*) AS n_deposits, sum(amount) AS total_amount
FROM activities
WHERE event_name = 'deposit'
GROUP BY event_date, currency
