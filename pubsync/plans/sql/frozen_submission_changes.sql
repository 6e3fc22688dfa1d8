-- uses: eligible_files, ledger_matches
SELECT DISTINCT ON (registry_id) registry_id, e.pub_id, title, record_id, modified_when
FROM eligible_files e
JOIN ledger_matches m ON m.pub_id = e.pub_id
JOIN submission_ledger USING (registry_id)
WHERE NOT updatable
    AND date_trunc('millisecond', modified_when) > date_trunc('millisecond', sent_modified_when)
ORDER BY registry_id, e.pub_id
