SELECT DISTINCT currency AS currency_name
FROM activities
WHERE event_name = 'deposit' AND event_date = DATE '2020-10-12'
