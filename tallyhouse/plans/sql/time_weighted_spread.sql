SELECT book, capture_date, sum(stood) AS covered_seconds, sum(spread * stood) / sum(stood) AS weighted_spread,
       coalesce(sum(stood) FILTER (spread > 0.5), 0) / sum(stood) AS wide_share
FROM (SELECT *, least(5, (lead(epoch_us(captured_at)) OVER in_time - epoch_us(captured_at)) / 1e6) AS stood
      FROM quotes WINDOW in_time AS (PARTITION BY book ORDER BY captured_at, seq))
GROUP BY book, capture_date
