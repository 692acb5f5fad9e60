SELECT book, threshold, count(*) FILTER (raised) AS n_alerts, avg(raised::INT) AS alert_share,
       count(DISTINCT capture_date) FILTER (raised) AS days_with_alerts, max(that_day) AS most_in_a_day
FROM (SELECT *, spread > threshold AS raised,
             count(*) FILTER (spread > threshold) OVER (PARTITION BY book, threshold, capture_date) AS that_day
      FROM (SELECT *, unnest([0.1, 0.25, 0.5, 1, 2, 5]::DOUBLE[]) AS threshold FROM quotes))
GROUP BY book, threshold
