-- uses: new_publications, current_record_rows
SELECT * FROM (
    SELECT pub_id,
        count(doi_key) OVER (PARTITION BY doi_key) > 1 AS shares_doi,
        count(repo_key) OVER (PARTITION BY repo_key) > 1 AS shares_repo_id,
        EXISTS (FROM submission_ledger l WHERE l.pub_id = w.pub_id) AS in_ledger,
        EXISTS (
            FROM registry_record WHERE site_unique_id = w.pub_id AND site_ownership_code = 'LBNLSCH'
        ) AS in_registry
    FROM current_record_rows w SEMI JOIN new_publications USING (pub_id))
WHERE shares_doi OR shares_repo_id OR in_ledger OR in_registry
