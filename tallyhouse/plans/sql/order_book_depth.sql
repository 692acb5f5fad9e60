SELECT *, bid_depth / nullif(bid_depth + ask_depth, 0) AS bid_share
FROM (SELECT seq, book, captured_at, (bid + ask) / 2 AS mid,
             coalesce(sum(amount) FILTER (side = 'bid' AND exact_price >= 0.995 * exact_mid), 0) AS bid_depth,
             coalesce(sum(amount) FILTER (side = 'ask' AND exact_price <= 1.005 * exact_mid), 0) AS ask_depth
      FROM (SELECT *, 0.5 * ((document ->> '$.payload.bids[0].price')::DECIMAL(28, 12)
                             + (document ->> '$.payload.asks[0].price')::DECIMAL(28, 12)) AS exact_mid
            FROM quotes)
      LEFT JOIN (SELECT seq, side, amount, try_cast(price_text AS DECIMAL(28, 12)) AS exact_price
                 FROM levels WHERE price > 0 AND amount > 0) USING (seq)
      GROUP BY seq, book, captured_at, bid, ask)
