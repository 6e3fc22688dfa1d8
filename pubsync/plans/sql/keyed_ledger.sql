SELECT *,
    CASE WHEN lower(rtrim(doi, ' ')) NOT IN ('', 'none', 'null')
        THEN lower(rtrim(doi, ' ')) END AS doi_key,
    CASE WHEN lower(rtrim(substr(ark, 12), ' ')) NOT IN ('', 'none', 'null')
        THEN lower(rtrim(substr(ark, 12), ' ')) END AS repo_key
FROM submission_ledger
