SELECT book, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds,
       (SELECT count(*) FROM responses r
        WHERE r.book = g.book AND r.captured_at > gap_start AND r.captured_at < gap_end) AS n_failed
FROM (SELECT book, captured_at AS gap_start, lead(captured_at) OVER (PARTITION BY book ORDER BY captured_at) AS gap_end
      FROM quotes) g
WHERE gap_end > gap_start + INTERVAL 5 SECOND
