SELECT seq, threshold, captured_at AS orderbook_timestamp, book, bid, ask, spread
FROM (SELECT *, unnest([0.1, 0.5, 1.0]::DOUBLE[]) AS threshold FROM quotes)
WHERE spread > threshold
