SELECT dim_name, member_name, min(event_name) AS only_in
FROM transactions UNPIVOT (member_name FOR dim_name IN (currency, tx_status))
GROUP BY dim_name, member_name
HAVING count(DISTINCT event_name) = 1
