SELECT *, captured_at::DATE AS capture_date,
       try_cast(document ->> '$.payload.bids[0].price' AS DOUBLE) AS bid,
       try_cast(document ->> '$.payload.asks[0].price' AS DOUBLE) AS ask
FROM (SELECT seq, book, make_timestamp(epoch_us(captured_at)) AS captured_at, status,
             CASE WHEN json_valid(body) THEN body END AS document
      FROM order_books)
