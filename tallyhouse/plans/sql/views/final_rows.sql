-- The staged rows after the steps of their spec. The one rename stated here is event_name to login_type.
SELECT seq, table_name, id, event_timestamp, user_id, filled AS amount, interface, currency, tx_status,
       if(renames, r.event_name, NULL) AS login_type,
       CASE WHEN (is_event OR is_money) AND 'event_name' IN steps THEN tag WHEN NOT renames THEN r.event_name
       END AS event_name
FROM (SELECT p.*, s.event_name AS tag, string_split(replace(s.conditions, ' ', ''), ',') AS steps,
             table_name = 'EVENT' AS is_event, table_name IN ('DEPOSIT', 'WITHDRAWAL') AS is_money,
             is_event AND 'column_rename' IN steps AND s.rename_columns LIKE '%event_name%login_type%' AS renames,
             if(is_money AND 'fill_na' IN steps, coalesce(amount, 0), amount) AS filled,
             row_number() OVER (PARTITION BY table_name, if(s.id_column_name = 'id', id::VARCHAR, user_id)
                                ORDER BY seq) AS copy_no
      FROM parsed_lines p JOIN cleaning_specs s USING (table_name)
      WHERE is_staged) r
WHERE (copy_no = 1 OR 'dedup' NOT IN steps)
  AND (NOT (is_event AND 'login_filter' IN steps) OR r.event_name IN ('login', '2falogin', 'login_api'))
  AND (NOT (is_money AND 'drop_negatives' IN steps)
       OR (filled >= 0 AND id IS NOT NULL AND event_timestamp IS NOT NULL AND user_id IS NOT NULL
           AND currency IS NOT NULL AND tx_status IS NOT NULL AND (table_name = 'DEPOSIT' OR interface IS NOT NULL)))
