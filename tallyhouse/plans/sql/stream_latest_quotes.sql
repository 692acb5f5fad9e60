SELECT book, seq, captured_at, bid, ask, spread, count(*) OVER (PARTITION BY book) AS n_quotes
FROM quotes
QUALIFY row_number() OVER (PARTITION BY book ORDER BY captured_at DESC, seq DESC) = 1
