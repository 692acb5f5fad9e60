WITH cohorts AS (
    SELECT user_id, min(event_month) AS cohort_month, count(*) OVER (PARTITION BY min(event_month)) AS cohort_size
    FROM transactions WHERE event_name = 'deposit' GROUP BY user_id
)
SELECT cohort_month, date_diff('month', cohort_month, event_month)::INT AS month_offset, cohort_size,
       count(DISTINCT user_id) AS n_active, count(DISTINCT user_id) / cohort_size AS retention
FROM cohorts JOIN transactions USING (user_id)
WHERE event_month >= cohort_month
GROUP BY cohort_month, event_month, cohort_size
