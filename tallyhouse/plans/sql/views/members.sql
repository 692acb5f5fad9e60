-- The category dimensions after one load, with new ids given in name order.
SELECT dim_name, member_name, member_id, false AS is_new
FROM stored_members
WHERE dim_name IN ('event_name', 'login_type', 'currency', 'interface', 'tx_status')
UNION ALL
SELECT dim_name, member_name,
       (SELECT greatest(max(member_id), 0) FROM stored_members s WHERE s.dim_name = n.dim_name)
           + row_number() OVER (PARTITION BY dim_name ORDER BY member_name),
       true
FROM (SELECT dim_name, member_name FROM category_names EXCEPT SELECT dim_name, member_name FROM stored_members) n
