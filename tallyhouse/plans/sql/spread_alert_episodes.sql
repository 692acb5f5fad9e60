WITH marked AS (
    SELECT *, (lag(spread) OVER in_time > 0.5
               AND captured_at <= lag(captured_at) OVER in_time + INTERVAL 5 SECOND) IS NOT TRUE AS opens
    FROM quotes WINDOW in_time AS (PARTITION BY book ORDER BY captured_at, seq)
)
SELECT first(seq ORDER BY captured_at, seq) AS first_seq, book, min(captured_at) AS started_at,
       max(captured_at) AS ended_at, count(*) AS n_quotes, max(spread) AS peak_spread
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY book ORDER BY captured_at, seq) AS episode
      FROM marked WHERE spread > 0.5)
GROUP BY book, episode
