SELECT load_id, event_timestamp::DATE AS event_date, if(table_name = 'EVENT', 'login', lower(table_name)) AS event_name,
       currency AS currency_name, count(*) AS n_rows,
       sum(coalesce(amount, 0)) FILTER (table_name <> 'EVENT') AS total_amount
FROM (SELECT *, 1 + (load_date >= DATE '2020-07-01')::INT + (load_date >= DATE '2021-07-01')::INT AS load_id
      FROM raw_activity
      QUALIFY seq = min(seq) OVER (PARTITION BY load_id, table_name, id))
WHERE flaw IS NULL
GROUP BY load_id, event_date, table_name, currency
