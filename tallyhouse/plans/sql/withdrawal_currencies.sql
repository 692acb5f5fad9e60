SELECT DISTINCT currency AS currency_name
FROM activities
WHERE event_name = 'withdrawal' AND event_date = DATE '2020-10-12'
