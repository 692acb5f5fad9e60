WITH marked AS (
    SELECT *, lead(seq) OVER in_time IS NULL AS is_last,
           (lag(spread) OVER in_time > threshold
            AND captured_at <= lag(captured_at) OVER in_time + INTERVAL 5 SECOND) IS NOT TRUE AS opens
    FROM quotes, (SELECT unnest([0.1, 0.5, 1.0])::DOUBLE AS threshold)
    WINDOW in_time AS (PARTITION BY threshold, book ORDER BY captured_at, seq)
)
SELECT threshold, first(seq ORDER BY captured_at, seq) AS first_seq, book, min(captured_at) AS started_at,
       max(captured_at) AS ended_at, count(*) AS n_quotes, max(spread) AS peak_spread, bool_or(is_last) AS is_open
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY threshold, book ORDER BY captured_at, seq) AS episode
      FROM marked WHERE spread > threshold)
GROUP BY threshold, book, episode
