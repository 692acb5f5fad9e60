SELECT event_timestamp, user_id, amount, event_name, currency AS currency_name, interface AS interface_name,
       tx_status AS tx_status_name, login_type AS login_type_name
FROM activities
