WITH steps (source, step, filled, filtered) AS (
    VALUES ('USERS', 'DEDUP', false, false), ('USERS', 'FINAL', false, false), ('EVENT', 'DEDUP', false, false)
    UNION ALL SELECT 'EVENT', unnest(['PURGE_LOGIN_TYPES', 'COLUMN_RENAME', 'EVENT_NAME', 'FINAL']), false, true
    UNION ALL SELECT source, unnest(['DEDUP', 'FILLNA', 'FILTER_AMOUNT', 'EVENT_NAME', 'FINAL']),
                     unnest([false, true, true, true, true]), unnest([false, false, true, true, true])
              FROM (VALUES ('DEPOSIT'), ('WITHDRAWAL')) money (source)
), first_copies (source, valid, null_amounts, other_nulls) AS (
    SELECT 'USERS', true, 0, (user_id IS NULL)::INT FROM (SELECT DISTINCT user_id FROM raw_users)
    UNION ALL
    SELECT table_name, flaw IS NULL, (table_name <> 'EVENT' AND amount IS NULL)::INT,
           (id IS NULL)::INT + (event_timestamp IS NULL)::INT + (user_id IS NULL)::INT
           + if(table_name = 'EVENT', (event_name IS NULL)::INT, (currency IS NULL)::INT + (tx_status IS NULL)::INT)
           + (table_name = 'WITHDRAWAL' AND interface IS NULL)::INT
    FROM raw_activity WHERE seq = first_seq
)
SELECT 'C_' || s.source || '_' || step AS table_name, count(valid) AS n_rows,
       coalesce(sum(other_nulls + if(filled, 0, null_amounts)), 0)::BIGINT AS n_nulls
FROM steps s LEFT JOIN first_copies f ON f.source = s.source AND (valid OR NOT filtered)
GROUP BY ALL
