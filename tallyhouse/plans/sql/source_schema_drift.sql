WITH files AS (
    SELECT folder, l.file_name, table_name, coalesce(header, []) AS header,
           CASE table_name
               WHEN 'USERS' THEN ['user_id']
               WHEN 'EVENT' THEN ['id', 'event_timestamp', 'user_id', 'event_name']
               WHEN 'WITHDRAWAL'
                   THEN ['id', 'event_timestamp', 'user_id', 'amount', 'interface', 'currency', 'tx_status']
               ELSE ['id', 'event_timestamp', 'user_id', 'amount', 'currency', 'tx_status']
           END AS declared,
           count(*) FILTER (NOT is_header AND line_text <> '') AS n_lines
    FROM csv_lines l JOIN cleaning_specs s ON s.file_name = trim(l.file_name, ' ')
    GROUP BY ALL
)
SELECT folder, file_name, table_name, column_name,
       CASE WHEN column_name NOT IN declared THEN 'unknown'
            WHEN column_name NOT IN header THEN 'missing'
            WHEN len([name FOR name IN header IF name = column_name]) > 1 THEN 'repeated'
       END AS drift,
       n_lines
FROM (SELECT *, unnest(list_distinct(header || declared)) AS column_name FROM files)
WHERE drift IS NOT NULL
