SELECT event_name, id, event_timestamp, user_id, amount, interface, currency, tx_status FROM transactions
