SELECT *,
    CASE WHEN lower(rtrim(doi, ' ')) NOT IN ('', 'none', 'null')
        THEN lower(rtrim(doi, ' ')) END AS doi_key,
    CASE WHEN lower(rtrim(repo_id, ' ')) NOT IN ('', 'none', 'null')
        THEN lower(rtrim(repo_id, ' ')) END AS repo_key
FROM publication_record
