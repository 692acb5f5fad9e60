-- The data lines of the files that have a spec, typed.
SELECT l.seq, l.folder, l.file_name, s.table_name, s.staging_table_name, v.* EXCLUDE (seq, unreadable),
       l.line_text,
       CASE WHEN l.header IS NULL THEN 'broken_header'
            WHEN l.fields IS NULL THEN 'broken_quoting'
            WHEN len(l.fields) > len(l.header) THEN 'surplus_fields'
            ELSE 'unreadable_' || v.unreadable
       END AS reason,
       reason IS NULL AS is_staged
FROM csv_lines l
JOIN cleaning_specs s ON s.file_name = trim(l.file_name, ' ')
LEFT JOIN (SELECT seq,
                  max(as_bigint) FILTER (column_name = 'id') AS id,
                  max(as_timestamp) FILTER (column_name = 'event_timestamp') AS event_timestamp,
                  max(cell) FILTER (column_name = 'user_id') AS user_id,
                  max(try_cast(cell AS DECIMAL(28, 8))) FILTER (column_name = 'amount') AS amount,
                  max(cell) FILTER (column_name = 'interface') AS interface,
                  max(cell) FILTER (column_name = 'currency') AS currency,
                  max(cell) FILTER (column_name = 'tx_status') AS tx_status,
                  max(cell) FILTER (column_name = 'event_name') AS event_name,
                  CASE WHEN bool_or(column_name = 'id' AND as_bigint IS NULL) THEN 'id'
                       WHEN bool_or(column_name = 'event_timestamp' AND as_timestamp IS NULL) THEN 'event_timestamp'
                       WHEN bool_or(column_name = 'amount'
                                    AND (NOT is_number OR try_cast(cell AS DECIMAL(28, 8)) IS NULL)) THEN 'amount'
                  END AS unreadable
           FROM csv_cells
           GROUP BY seq) v ON v.seq = l.seq
WHERE NOT l.is_header AND l.line_text <> ''
