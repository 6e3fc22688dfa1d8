-- uses: eligible_files, ledger_matches
SELECT registry_id, substr(l.ark, 12) AS sent_repo_id, e.* EXCLUDE (verdict)
FROM eligible_files e
JOIN ledger_matches m ON m.pub_id = e.pub_id
JOIN submission_ledger l USING (registry_id)
WHERE updatable
    AND date_trunc('millisecond', e.modified_when) > date_trunc('millisecond', sent_modified_when)
