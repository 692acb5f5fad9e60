WITH counted AS (SELECT dim_name, member_name, count(*) AS n_rows FROM category_names GROUP BY ALL)
SELECT c.dim_name, c.member_name, first(u.member_name ORDER BY u.n_rows DESC, u.member_name) AS usual_name, c.n_rows
FROM counted c
JOIN counted u ON u.dim_name = c.dim_name AND lower(trim(u.member_name, ' ')) = lower(trim(c.member_name, ' '))
GROUP BY ALL
HAVING usual_name <> c.member_name
