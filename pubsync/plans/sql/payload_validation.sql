-- uses: submission_payloads
SELECT * FROM (
    SELECT submission_type, request_key, unnest([
        CASE WHEN title IS NULL OR trim(title, ' ') = '' THEN 'no_title' END,
        CASE WHEN product_size IS NULL OR product_size <= 0 THEN 'no_size' END,
        CASE WHEN len(persons) + len([o FOR o IN organizations IF o.type = 'AUTHOR']) = 0
            THEN 'no_people' END,
        CASE WHEN len([p FOR p IN persons IF p.last_name IS NULL]) > 0 THEN 'no_last_name' END,
        CASE WHEN len([i FOR i IN identifiers IF i.value IS NULL]) > 0 THEN 'null_identifier' END,
        CASE WHEN product_type = 'JA' AND (journal_name IS NULL OR journal_name = '')
            THEN 'no_journal' END,
        CASE WHEN doi NOT LIKE '10.%' THEN 'bad_doi' END
    ]) AS fault, site_unique_id AS pub_id
    FROM submission_payloads
) WHERE fault IS NOT NULL
