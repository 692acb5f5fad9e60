SELECT seq, id, event_timestamp, event_timestamp::DATE AS event_date,
       date_trunc('month', event_timestamp)::DATE AS event_month, user_id,
       if(table_name = 'EVENT', NULL, coalesce(amount, 0)) AS amount, interface, currency, tx_status,
       r.event_name AS login_type, if(table_name = 'EVENT', 'login', lower(table_name)) AS event_name
FROM raw_activity r
WHERE seq = first_seq AND flaw IS NULL
