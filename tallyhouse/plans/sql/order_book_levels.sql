SELECT seq, side, level_no, captured_at, book, price, amount FROM levels
