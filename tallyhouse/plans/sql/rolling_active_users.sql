SELECT c.event_date,
       count(DISTINCT user_id) FILTER (t.event_date = c.event_date) AS active_1d,
       count(DISTINCT user_id) FILTER (t.event_date >= c.event_date - 6) AS active_7d,
       count(DISTINCT user_id) AS active_30d
FROM (SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS event_date
      FROM transactions) c
LEFT JOIN transactions t ON t.event_date BETWEEN c.event_date - 29 AND c.event_date
GROUP BY c.event_date
