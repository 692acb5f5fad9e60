SELECT seq, id, event_timestamp, user_id, amount,
       if(interface = 'APP', 'app', interface) AS interface,
       CASE WHEN currency = 'MXN' THEN 'mxn' WHEN currency IN ('BTC', 'xbt') THEN 'btc' ELSE currency END AS currency,
       if(tx_status IN ('COMPLETE', 'completed'), 'complete', tx_status) AS tx_status
FROM raw_activity
WHERE table_name = 'WITHDRAWAL'
