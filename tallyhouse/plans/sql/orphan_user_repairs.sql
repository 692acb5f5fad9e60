SELECT o.user_id, min(k.user_id) AS known_user_id, n_activities
FROM (SELECT user_id, count(*) AS n_activities FROM activities ANTI JOIN known_users USING (user_id) GROUP BY ALL) o
JOIN known_users k ON lower(trim(k.user_id, ' ')) = lower(trim(o.user_id, ' '))
GROUP BY ALL
HAVING count(*) = 1
