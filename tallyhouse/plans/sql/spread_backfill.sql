SELECT strftime(captured_at, '%Y-%m-%dT%H:%M:%S.%f') AS orderbook_timestamp, book, bid, ask, spread,
       capture_date::VARCHAR AS day_key
FROM quotes
