SELECT user_id, count(*) AS approx_logins, (sum(count(*)) OVER ())::BIGINT AS total_logins
FROM logins
WHERE user_id IS NOT NULL
GROUP BY user_id
QUALIFY approx_logins > 0.005 * total_logins
