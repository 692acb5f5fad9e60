-- The non-null fields of the well-formed data lines, with their reading as each type.
SELECT *,
       if(regexp_full_match(cell, '[+-]?\d+'), try_cast(cell AS BIGINT), NULL) AS as_bigint,
       regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)') AS is_number,
       CASE WHEN regexp_full_match(
                     cell, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d(:?\d\d)?)?')
            THEN make_timestamp(epoch_us(try_cast(
                     if(regexp_matches(cell[20:], '[Z+-]'), cell, cell || 'Z') AS TIMESTAMPTZ)))
       END AS as_timestamp
FROM (SELECT seq, folder, file_name, generate_subscripts(header, 1) AS column_no,
             unnest(header) AS column_name, unnest(fields) AS cell
      FROM csv_lines
      WHERE NOT is_header AND len(fields) <= len(header))
WHERE cell NOT IN ('', 'NA', 'N/A', 'NaN', 'null', 'NULL')
