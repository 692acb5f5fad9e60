SELECT book, time_bucket(INTERVAL 5 MINUTE, captured_at) - to_minutes(earlier) AS window_start, count(*) AS n_quotes,
       min(spread) AS min_spread, avg(spread) AS mean_spread, max(spread) AS max_spread
FROM (SELECT *, unnest([0, 5]) AS earlier FROM quotes)
GROUP BY ALL
