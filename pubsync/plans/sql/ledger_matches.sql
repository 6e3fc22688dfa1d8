-- uses: current_record_rows, keyed_ledger
SELECT r.pub_id, l.registry_id,
    coalesce(r.doi_key = l.doi_key, false) AS by_doi,
    coalesce(r.repo_key = l.repo_key, false) AS by_repo_id,
    coalesce(r.pub_id = l.pub_id, false) AS by_pub_id,
    l.registry_id >= 2568336 AS updatable
FROM current_record_rows r
JOIN keyed_ledger l ON r.doi_key = l.doi_key OR r.repo_key = l.repo_key OR r.pub_id = l.pub_id
