WITH ladder AS (
    SELECT seq, price, price * amount AS cost,
           coalesce(sum(price * amount) OVER (PARTITION BY seq ORDER BY price, level_no
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS cheaper
    FROM levels WHERE side = 'ask' AND price > 0 AND amount > 0
), fills AS (
    SELECT seq, sum(least(cost, 100000 - cheaper)) AS paid, sum(least(cost, 100000 - cheaper) / price) AS got
    FROM ladder WHERE cheaper < 100000 GROUP BY seq
)
SELECT seq, book, captured_at, ask, coalesce(paid, 0) AS spent, coalesce(got, 0) AS bought, paid / got AS average_price
FROM quotes LEFT JOIN fills USING (seq)
