-- uses: current_records
WITH clean AS (
    SELECT pub_id, record_id,
        regexp_replace(lower(trim(doi, ' ')), '^https://doi\.example\.org/', '') AS clean_doi
    FROM publication_record WHERE clean_doi LIKE '10.%'
)
SELECT pub_id, clean_doi AS suggested_doi, count(*) AS votes,
    count(*) OVER (PARTITION BY pub_id) - 1 AS rivals
FROM clean
WHERE pub_id IN (SELECT pub_id FROM current_records ANTI JOIN clean USING (record_id))
GROUP BY pub_id, clean_doi
QUALIFY row_number() OVER (PARTITION BY pub_id ORDER BY votes DESC, max(record_id) DESC) = 1
