SELECT event_timestamp, user_id, amount,
       (SELECT member_id FROM members WHERE dim_name = 'event_name' AND member_name = event_name) AS event_name_id,
       (SELECT member_id FROM members WHERE dim_name = 'currency' AND member_name = currency) AS currency_id,
       (SELECT member_id FROM members WHERE dim_name = 'interface' AND member_name = interface) AS interface_id,
       (SELECT member_id FROM members WHERE dim_name = 'tx_status' AND member_name = tx_status) AS tx_status_id,
       (SELECT member_id FROM members WHERE dim_name = 'login_type' AND member_name = login_type) AS login_type_id,
       event_name, currency AS currency_name, interface AS interface_name, tx_status AS tx_status_name,
       login_type AS login_type_name
FROM activities
