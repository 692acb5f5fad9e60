SELECT currency AS currency_name, sum(amount) AS total_amount
FROM activities
WHERE event_name = 'deposit' AND event_date = DATE '2020-10-12'
GROUP BY currency
