SELECT currency, event_month, (row_number() OVER (league ORDER BY total_amount DESC, user_id))::INT AS place, user_id,
       total_amount, total_amount::DOUBLE / nullif(sum(total_amount) OVER league, 0)::DOUBLE AS share
FROM (SELECT currency, event_month, user_id, sum(amount) AS total_amount
      FROM activities WHERE event_name = 'deposit' GROUP BY ALL)
WINDOW league AS (PARTITION BY currency, event_month)
QUALIFY place <= 10
