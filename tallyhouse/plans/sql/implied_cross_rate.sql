WITH ticks AS (
    SELECT * FROM quotes WHERE bid > 0 AND ask > 0 QUALIFY seq = max(seq) OVER (PARTITION BY book, captured_at)
)
SELECT captured_at, btc.bid / usd.ask AS implied_bid, btc.ask / usd.bid AS implied_ask,
       (implied_ask - implied_bid) * 100 / implied_ask AS implied_spread
FROM ticks btc JOIN ticks usd USING (captured_at)
WHERE btc.book = 'btc_mxn' AND usd.book = 'usd_mxn'
