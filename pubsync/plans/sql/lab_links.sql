SELECT pub_id, user_id, lower(trim(primary_group, ' ')) AS lab_group
FROM publication_user JOIN staff_user USING (user_id)
WHERE primary_group ILIKE '%lbl%'
