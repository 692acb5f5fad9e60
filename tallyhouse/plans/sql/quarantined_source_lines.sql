SELECT seq, folder, file_name, staging_table_name, reason, line_text FROM parsed_lines WHERE NOT is_staged
