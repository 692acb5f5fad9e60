SELECT event_month AS login_month, login_type, count(*) AS n_logins, count(DISTINCT user_id) AS n_users,
       count(*) / sum(count(*)) OVER (PARTITION BY event_month) AS share
FROM logins
WHERE event_month IS NOT NULL
GROUP BY event_month, login_type
