/* The eight standard questions, for a star published under any names.
   Days are given as the UTC instants at which they begin; that keeps the answers independent of the session's zone. */

-- 1. How many users moved money on a day?
SELECT count(DISTINCT user_id) AS n
FROM ${USER_ACTIVITIES_FACT}
WHERE event_name_id IN (SELECT id FROM ${EVENT_NAME_DIM} WHERE event_name IN ('deposit', 'withdrawal'))
  AND event_timestamp >= :activity_day AND event_timestamp < :activity_day + INTERVAL 86400 SECONDS;

-- 2. Which known users have never paid anything in?
SELECT user_id AS subject
FROM ${USERS_DIM}
ANTI JOIN (SELECT DISTINCT user_id
           FROM ${USER_ACTIVITIES_FACT}
           WHERE event_name_id IN (SELECT id FROM ${EVENT_NAME_DIM} WHERE event_name = 'deposit')) USING (user_id)
WHERE user_id IS NOT NULL;

-- 3. Who had been active more than a number of times by the end of a day?
SELECT user_id AS subject, count(*) AS n
FROM ${USER_ACTIVITIES_FACT}
WHERE event_timestamp < :history_end + INTERVAL 86400 SECONDS
GROUP BY user_id
HAVING n > :more_than
ORDER BY n DESC;

-- 4. When did each user last log in?
SELECT user_id AS subject, max(event_timestamp) AS last_login
FROM ${USER_ACTIVITIES_FACT}
WHERE event_name_id IN (SELECT id FROM ${EVENT_NAME_DIM} WHERE event_name = 'login')
GROUP BY user_id
ORDER BY last_login DESC;

-- 5. How often did each user log in from one day to another?
SELECT user_id AS subject, count(*) AS n
FROM ${USER_ACTIVITIES_FACT}
WHERE event_name_id IN (SELECT id FROM ${EVENT_NAME_DIM} WHERE event_name = 'login')
  AND event_timestamp >= :logins_from AND event_timestamp < :logins_to + INTERVAL 86400 SECONDS
GROUP BY user_id
ORDER BY n DESC;

-- 6. Which currencies came in on a day?
SELECT DISTINCT currency_name AS subject
FROM ${CURRENCY_DIM}
WHERE id IN (SELECT DISTINCT currency_id
             FROM ${USER_ACTIVITIES_FACT}
             WHERE event_name_id IN (SELECT id FROM ${EVENT_NAME_DIM} WHERE event_name = 'deposit')
               AND event_timestamp >= :currency_day AND event_timestamp < :currency_day + INTERVAL 86400 SECONDS);

-- 7. Which currencies went out on that day?
SELECT DISTINCT currency_name AS subject
FROM ${CURRENCY_DIM}
WHERE id IN (SELECT DISTINCT currency_id
             FROM ${USER_ACTIVITIES_FACT}
             WHERE event_name_id IN (SELECT id FROM ${EVENT_NAME_DIM} WHERE event_name = 'withdrawal')
               AND event_timestamp >= :currency_day AND event_timestamp < :currency_day + INTERVAL 86400 SECONDS);

-- 8. How much of each currency came in on that day?
SELECT currency_name AS subject, total_amount
FROM (SELECT currency_id AS id, sum(amount) AS total_amount
      FROM ${USER_ACTIVITIES_FACT}
      WHERE event_name_id IN (SELECT id FROM ${EVENT_NAME_DIM} WHERE event_name = 'deposit')
        AND event_timestamp >= :currency_day AND event_timestamp < :currency_day + INTERVAL 86400 SECONDS
      GROUP BY currency_id)
JOIN ${CURRENCY_DIM} USING (id)
ORDER BY total_amount DESC;
