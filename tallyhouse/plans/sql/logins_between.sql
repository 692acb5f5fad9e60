SELECT user_id, count(*) AS logins FROM logins WHERE year(event_date) = 2020 GROUP BY user_id
