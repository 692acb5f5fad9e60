SELECT table_name, id, count(*) AS n_copies,
       count(DISTINCT (event_timestamp, user_id, amount, interface, currency, tx_status, event_name)) AS n_versions,
       first_seq, bool_or(seq = first_seq AND flaw IS NOT NULL) AND bool_or(flaw IS NULL) AS hides_valid
FROM raw_activity
WHERE id IS NOT NULL
GROUP BY table_name, id, first_seq
HAVING n_versions > 1
