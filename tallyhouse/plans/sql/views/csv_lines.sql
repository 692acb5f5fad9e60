-- Every line with its fields, null if its quoting is broken, and the fields of its file's header.
SELECT *, first_value(fields) OVER in_file AS header, seq = first_value(seq) OVER in_file AS is_header
FROM (SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
                     THEN [if(field LIKE '"%', replace(field[2:-3], '""', '"'), field[:-2])
                           FOR field IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),')]
                END AS fields
      FROM source_lines)
WINDOW in_file AS (PARTITION BY folder, file_name ORDER BY seq)
