SELECT seq, id, event_timestamp, user_id, coalesce(amount, 0) AS amount, interface, currency, tx_status,
       flaw IS NOT NULL AS incomplete
FROM raw_activity
WHERE table_name = 'WITHDRAWAL' AND seq = first_seq AND flaw IS DISTINCT FROM 'negative_amount'
