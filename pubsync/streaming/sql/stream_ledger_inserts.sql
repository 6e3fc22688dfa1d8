-- uses: metadata_outcomes, distinct_replies
WITH added AS (
    SELECT DISTINCT ON (accepted_id) accepted_id, o.pub_id, reply_id, received_at
    FROM metadata_outcomes o JOIN distinct_replies USING (reply_id)
    WHERE o.stage = 'metadata_create' AND o.pub_id IS NOT NULL AND accepted_id IS NOT NULL
        AND accepted_id NOT IN (SELECT registry_id FROM submission_ledger)
    ORDER BY accepted_id, reply_id
)
SELECT accepted_id AS registry_id, pub_id, received_at::DATE AS date_stamp,
    EXISTS (FROM submission_ledger l WHERE l.pub_id = added.pub_id)
        OR reply_id > min(reply_id) OVER (PARTITION BY pub_id) AS is_repeat
FROM added
