WITH rules AS (
    FROM (VALUES ('currency', 'MXN', 'mxn'), ('currency', 'BTC', 'btc'), ('currency', 'xbt', 'btc'),
                 ('tx_status', 'COMPLETE', 'complete'), ('tx_status', 'completed', 'complete'),
                 ('interface', 'APP', 'app')) AS r(dim_name, member_name, merged_into)
    SEMI JOIN members USING (dim_name, member_name)
), counted AS (
    SELECT dim_name, member_name, member_id, merged_into,
           (SELECT count(*) FROM category_names c
            WHERE c.dim_name = m.dim_name AND c.member_name = m.member_name) AS facts_before
    FROM members m LEFT JOIN rules USING (dim_name, member_name)
    UNION ALL
    SELECT dim_name, merged_into,
           (SELECT max(member_id) FROM members m WHERE m.dim_name = added.dim_name)
               + row_number() OVER (PARTITION BY dim_name ORDER BY merged_into),
           NULL, 0
    FROM (SELECT dim_name, merged_into FROM rules EXCEPT SELECT dim_name, member_name FROM members) added
)
SELECT *, (SELECT coalesce(sum(facts_before), 0) FROM counted other
           WHERE other.dim_name = own.dim_name AND coalesce(other.merged_into, other.member_name) = own.member_name
          )::BIGINT AS facts_after
FROM counted own
