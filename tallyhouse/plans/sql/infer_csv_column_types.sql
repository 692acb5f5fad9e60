SELECT folder, file_name, column_no::INT AS column_no, column_name, count(cell) AS n_values,
       CASE WHEN count(cell) = 0 THEN 'empty'
            WHEN column_name = 'event_timestamp' AND count(as_timestamp) = count(cell) THEN 'timestamp'
            WHEN count(as_bigint) = count(cell) THEN 'bigint'
            WHEN bool_and(is_number) THEN 'double'
            ELSE 'string'
       END AS inferred_type
FROM (SELECT folder, file_name, generate_subscripts(header, 1) AS column_no, unnest(header) AS column_name
      FROM csv_lines WHERE is_header)
LEFT JOIN csv_cells USING (folder, file_name, column_no, column_name)
GROUP BY folder, file_name, column_no, column_name
