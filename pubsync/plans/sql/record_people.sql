-- uses: listed_people
SELECT record_id, coalesce(persons, []) AS persons
FROM publication_record LEFT JOIN (
    SELECT record_id, list(
        struct_pack(last_name, first_name, middle_name, email, phone, type, contributor_type)
        ORDER BY person_index, last_name NULLS FIRST, first_name NULLS FIRST,
            middle_name NULLS FIRST, email NULLS FIRST, phone NULLS FIRST, type NULLS FIRST
    ) AS persons
    FROM listed_people GROUP BY record_id
) USING (record_id)
