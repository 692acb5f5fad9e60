WITH volumes AS (
    SELECT event_name, event_date, count(seq) AS n_rows
    FROM (SELECT DISTINCT event_name FROM activities)
    CROSS JOIN (SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS event_date
                FROM activities)
    LEFT JOIN activities USING (event_name, event_date)
    GROUP BY ALL
)
SELECT v.*, avg(earlier.n_rows) AS usual, v.n_rows / nullif(avg(earlier.n_rows), 0) AS ratio
FROM volumes v
LEFT JOIN volumes earlier ON earlier.event_name = v.event_name AND isodow(earlier.event_date) = isodow(v.event_date)
    AND v.event_date - earlier.event_date BETWEEN 1 AND 56
GROUP BY v.event_name, v.event_date, v.n_rows
