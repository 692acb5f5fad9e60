SELECT dim_name, member_name, event_timestamp
FROM activities UNPIVOT (member_name FOR dim_name IN (event_name, login_type, currency, interface, tx_status))
