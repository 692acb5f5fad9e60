SELECT *, (ask - bid) * 100 / ask AS spread
FROM responses
WHERE status = 200 AND isfinite(bid) AND isfinite(ask) AND ask <> 0
