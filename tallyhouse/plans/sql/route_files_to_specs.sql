SELECT f.folder, f.file_name, s.table_name, s.staging_table_name, n_lines,
       CASE WHEN s.file_name IS NULL THEN 'no_spec' WHEN n_lines = 0 THEN 'empty' ELSE 'load' END AS action
FROM (SELECT folder, file_name, count(*) FILTER (NOT is_header AND line_text <> '') AS n_lines
      FROM csv_lines GROUP BY ALL) f
LEFT JOIN cleaning_specs s ON s.file_name = trim(f.file_name, ' ')
