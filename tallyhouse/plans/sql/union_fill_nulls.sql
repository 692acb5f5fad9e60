SELECT table_name, seq, coalesce(id, 0) AS id, event_timestamp, coalesce(user_id, '0') AS user_id,
       coalesce(amount, 0) AS amount, coalesce(interface, '0') AS interface, coalesce(currency, '0') AS currency,
       coalesce(tx_status, '0') AS tx_status, coalesce(event_name, '0') AS event_name
FROM raw_activity
