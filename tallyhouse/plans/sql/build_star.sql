SELECT table_name, rows_before, rows_added, rows_before + rows_added AS rows_after
FROM (SELECT upper(dim_name) || '_DIM' AS table_name, count(*) FILTER (NOT is_new) AS rows_before,
             count(*) FILTER (is_new) AS rows_added
      FROM (SELECT unnest(['event_name', 'login_type', 'currency', 'interface', 'tx_status']) AS dim_name)
      LEFT JOIN members USING (dim_name)
      GROUP BY dim_name
      UNION ALL
      SELECT 'USERS_DIM', (SELECT count(*) FROM stored_users), count(*)
      FROM known_users ANTI JOIN stored_users USING (user_id)
      UNION ALL
      SELECT 'USER_ACTIVITIES_FACT', 0, count(*) FROM activities)
