WITH mids AS (
    SELECT book, captured_at, arg_max((bid + ask) / 2, seq) AS mid FROM all_quotes WHERE book <> 'mxn_mxn' GROUP BY ALL
)
SELECT event_name, id, event_timestamp, currency, amount, captured_at AS quoted_at,
       if(currency = 'mxn', 1, mid) AS rate, amount::DOUBLE * rate AS value_mxn
FROM transactions ASOF LEFT JOIN mids ON book = currency || '_mxn' AND event_timestamp >= captured_at
