SELECT currency, event_date,
       coalesce(sum(amount) FILTER (event_name = 'deposit'), 0) AS deposited,
       coalesce(sum(amount) FILTER (event_name = 'withdrawal'), 0) AS withdrawn,
       sum(signed_amount) AS net_flow,
       sum(sum(signed_amount)) OVER (PARTITION BY currency ORDER BY event_date) AS cumulative_net
FROM transactions
WHERE tx_status = 'complete'
GROUP BY currency, event_date
