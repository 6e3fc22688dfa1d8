-- uses: keyed_records, keyed_ledger, agency_links
WITH deposits AS (
    FROM keyed_records WHERE lower(rtrim(data_source, ' ')) = 'repository' AND repo_key IS NOT NULL
)
SELECT * FROM (
    SELECT registry_id, pub_id, repo_key AS repo_id,
        CASE
            WHEN repo_key NOT IN (SELECT repo_key FROM deposits) THEN 'deposit_gone'
            WHEN repo_key NOT IN (
                SELECT repo_key FROM deposits JOIN record_file USING (record_id)
                WHERE filename IS NOT NULL AND source_url IS NOT NULL
                    AND file_id NOT ILIKE '%/supp/%'
            ) THEN 'file_gone'
            WHEN repo_key NOT IN (SELECT repo_key FROM deposits JOIN agency_links USING (pub_id))
                THEN 'funding_gone'
        END AS reason
    FROM keyed_ledger WHERE repo_key IS NOT NULL)
WHERE reason IS NOT NULL
