SELECT captured_at AS orderbook_timestamp, book, bid, ask, spread, capture_date AS record_date FROM quotes
