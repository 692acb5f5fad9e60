SELECT *, (spread - baseline_mean) / baseline_std AS z_score
FROM (SELECT seq, book, captured_at, spread, count(*) OVER baseline AS n_baseline,
             avg(spread) OVER baseline AS baseline_mean, stddev_samp(spread) OVER baseline AS baseline_std
      FROM quotes
      WINDOW baseline AS (PARTITION BY book ORDER BY epoch_us(captured_at)
                          RANGE BETWEEN 60000000 PRECEDING AND 1 PRECEDING))
WHERE n_baseline >= 10 AND baseline_std > 0.000001 AND z_score > 3
