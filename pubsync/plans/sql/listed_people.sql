SELECT *,
    CASE
        WHEN lower(rtrim(property, ' ')) IN ('authors', 'associated-authors') THEN 'AUTHOR'
        WHEN lower(rtrim(property, ' ')) = 'editors' THEN 'CONTRIBUTING'
    END AS type,
    CASE WHEN lower(rtrim(property, ' ')) = 'editors' THEN 'Editor' END AS contributor_type
FROM record_person
WHERE person_index < 500
