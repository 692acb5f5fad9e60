SELECT table_name, load_date, count(*) AS n_rows, count(*) FILTER (event_date < load_date) AS n_late,
       count(DISTINCT event_date) FILTER (event_date < load_date) AS n_days_reopened,
       max(load_date - event_date)::INT AS max_lag_days
FROM (SELECT *, event_timestamp::DATE AS event_date FROM raw_activity WHERE seq = first_seq)
GROUP BY table_name, load_date
