WITH cells AS (
    SELECT 'USERS' AS table_name, 'user_id' AS column_name, user_id AS cell FROM raw_users
    UNION ALL
    SELECT table_name, column_name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_activity)
    UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (id, event_timestamp, user_id, amount, interface, currency, tx_status, event_name))
), declared (table_name, column_name) AS (
    SELECT 'USERS', 'user_id'
    UNION ALL SELECT 'EVENT', unnest(['id', 'event_timestamp', 'user_id', 'event_name'])
    UNION ALL SELECT 'DEPOSIT', unnest(['id', 'event_timestamp', 'user_id', 'amount', 'currency', 'tx_status'])
    UNION ALL SELECT 'WITHDRAWAL',
                     unnest(['id', 'event_timestamp', 'user_id', 'amount', 'interface', 'currency', 'tx_status'])
)
SELECT table_name, column_name, coalesce(sum(n), 0)::BIGINT AS n_rows,
       coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS n_nulls, count(cell) AS n_distinct,
       coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count
FROM declared LEFT JOIN (SELECT *, count(*) AS n FROM cells GROUP BY ALL) USING (table_name, column_name)
GROUP BY ALL
