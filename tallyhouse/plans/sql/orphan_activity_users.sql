SELECT user_id, count(*) AS n_activities, min(event_timestamp) AS first_activity, max(event_timestamp) AS last_activity
FROM activities ANTI JOIN known_users USING (user_id)
WHERE user_id IS NOT NULL
GROUP BY user_id
