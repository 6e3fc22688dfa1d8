-- uses: deposited_files, ledger_matches, media_updates
WITH embargoes AS (
    SELECT pub_id, max(embargo_release_date) AS embargo_end FROM deposited_files GROUP BY pub_id
)
SELECT registry_id, e.pub_id, 'sent_early' AS breach, embargo_end,
    (embargo_end - date_stamp)::INT AS days_early
FROM embargoes e JOIN ledger_matches USING (pub_id) JOIN submission_ledger USING (registry_id)
WHERE by_repo_id AND media_id IS NOT NULL AND date_stamp < embargo_end
UNION
SELECT registry_id, pub_id, 'pending_upload', embargo_end, (embargo_end - DATE '2025-09-15')::INT
FROM embargoes JOIN media_updates USING (pub_id)
WHERE embargo_end >= DATE '2025-09-15'
