SELECT seq, staging_table_name, id, event_timestamp, user_id, amount, interface, currency, tx_status, event_name
FROM parsed_lines
WHERE is_staged
