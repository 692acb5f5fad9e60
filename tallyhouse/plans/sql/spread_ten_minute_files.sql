SELECT book, window_start, count(*) AS n_records, min(captured_at) AS first_timestamp,
       max(captured_at) AS last_timestamp,
       'batch_book=' || book || '/batch_start=' || strftime(window_start, '%Y%m%dT%H%M') AS batch_path
FROM (SELECT *, time_bucket(INTERVAL 10 MINUTE, captured_at) AS window_start FROM quotes)
GROUP BY book, window_start
