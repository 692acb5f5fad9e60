SELECT user_id, currency, net_position, last_activity, (DATE '2021-10-12' - last_activity::DATE)::INT AS days_idle
FROM (SELECT user_id, currency, sum(signed_amount) AS net_position
      FROM transactions WHERE tx_status = 'complete' AND event_date <= DATE '2021-10-12' GROUP BY ALL)
JOIN (SELECT user_id, max(event_timestamp) AS last_activity
      FROM activities WHERE event_date <= DATE '2021-10-12' GROUP BY ALL) USING (user_id)
WHERE days_idle > 180 AND net_position > 0
