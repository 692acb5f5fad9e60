WITH ticks AS (
    SELECT * FROM all_quotes WHERE bid > 0 AND ask > 0 QUALIFY seq = max(seq) OVER (PARTITION BY book, captured_at)
)
SELECT captured_at, direct.bid AS direct_bid, direct.ask AS direct_ask,
       btc.bid / usd.ask AS implied_bid, btc.ask / usd.bid AS implied_ask,
       if(implied_bid / direct_ask >= direct_bid / implied_ask, 'direct', 'implied') AS buy_from,
       100 * (if(buy_from = 'direct', implied_bid / direct_ask, direct_bid / implied_ask) - 1) AS gain
FROM ticks btc JOIN ticks usd USING (captured_at) JOIN ticks direct USING (captured_at)
WHERE btc.book = 'btc_mxn' AND usd.book = 'usd_mxn' AND direct.book = 'btc_usd'
