-- Every raw activity row, with the first seq of its id and the reason, if any, why it is invalid by itself.
SELECT * REPLACE (make_timestamp(epoch_us(event_timestamp)) AS event_timestamp),
       min(seq) OVER (PARTITION BY table_name, id) AS first_seq,
       CASE WHEN table_name = 'EVENT' THEN if(event_name IN ('login', '2falogin', 'login_api'), NULL, 'not_login')
            WHEN amount < 0 THEN 'negative_amount'
            WHEN id IS NULL OR event_timestamp IS NULL OR user_id IS NULL OR currency IS NULL OR tx_status IS NULL
                 OR (table_name = 'WITHDRAWAL' AND interface IS NULL) THEN 'missing_value'
       END AS flaw
FROM (SELECT 'DEPOSIT' AS table_name, * FROM raw_deposits
      UNION ALL BY NAME SELECT 'WITHDRAWAL' AS table_name, * FROM raw_withdrawals
      UNION ALL BY NAME SELECT 'EVENT' AS table_name, * FROM raw_events)
