-- uses: chosen_metadata_updates, sent_values, last_replies, metadata_outcomes
WITH accepted AS (
    SELECT u.registry_id, v.*
    FROM chosen_metadata_updates u
    JOIN sent_values v ON v.pub_id = u.pub_id
    JOIN last_replies r ON r.stage = 'metadata_replace' AND r.request_key = u.registry_id
    JOIN metadata_outcomes USING (reply_id)
    WHERE success
)
SELECT * FROM submission_ledger ANTI JOIN accepted USING (registry_id)
UNION ALL BY NAME
SELECT a.*, l.* EXCLUDE (registry_id, pub_id, ark, repo_id, doi, report_number, sent_modified_when)
FROM submission_ledger l JOIN accepted a ON a.registry_id = l.registry_id
