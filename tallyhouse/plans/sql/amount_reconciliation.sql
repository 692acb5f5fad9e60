SELECT table_name, currency, count(*) AS n_raw, count(*) FILTER (class = 'clean') AS n_clean,
       coalesce(sum(amount), 0) AS raw_amount,
       coalesce(sum(amount) FILTER (class = 'duplicate'), 0) AS duplicate_amount,
       coalesce(sum(amount) FILTER (class = 'negative_amount'), 0) AS negative_amount,
       coalesce(sum(amount) FILTER (class = 'missing_value'), 0) AS incomplete_amount,
       coalesce(sum(amount) FILTER (class = 'clean'), 0) AS clean_amount
FROM (SELECT *, if(seq > first_seq, 'duplicate', coalesce(flaw, 'clean')) AS class FROM raw_activity)
WHERE table_name <> 'EVENT'
GROUP BY table_name, currency
