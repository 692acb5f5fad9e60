SELECT event_timestamp, user_id, amount, event_name, currency AS currency_name, interface AS interface_name,
       tx_status AS tx_status_name, login_type AS login_type_name,
       EXISTS (FROM known_users k WHERE k.user_id = a.user_id) AS user_known
FROM activities a
