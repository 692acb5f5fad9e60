SELECT seq, book, captured_at, bid, ask, spread FROM quotes
