SELECT event_timestamp, user_id, amount, event_name, currency AS currency_name, interface AS interface_name,
       tx_status AS tx_status_name, login_type AS login_type_name,
       coalesce(user_id IN (SELECT user_id FROM stored_users
                            UNION SELECT user_id FROM final_rows WHERE table_name = 'USERS'), false) AS user_known
FROM final_rows
WHERE table_name IN ('DEPOSIT', 'WITHDRAWAL', 'EVENT')
