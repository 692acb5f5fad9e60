SELECT dim_name, member_name, count(*) AS n_rows, min(event_timestamp) AS first_seen
FROM category_names ANTI JOIN stored_members USING (dim_name, member_name)
GROUP BY dim_name, member_name
