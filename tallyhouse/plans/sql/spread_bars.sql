SELECT book, date_trunc('minute', captured_at) AS bar_start, count(*) AS n_quotes,
       first(spread ORDER BY captured_at, seq) AS open_spread, max(spread) AS high_spread, min(spread) AS low_spread,
       last(spread ORDER BY captured_at, seq) AS close_spread, avg(spread) AS mean_spread
FROM quotes
GROUP BY ALL
