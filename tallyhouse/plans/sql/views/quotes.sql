SELECT * FROM all_quotes WHERE book IN ('btc_mxn', 'usd_mxn')
