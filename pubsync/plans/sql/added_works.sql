-- uses: chosen_new_works, last_replies, metadata_outcomes
SELECT accepted_id AS registry_id, w.*,
    file_url IN (SELECT file_url FROM file_download WHERE http_status = 200) AS served
FROM chosen_new_works w
JOIN last_replies r ON r.stage = 'metadata_create' AND r.request_key = w.pub_id
JOIN metadata_outcomes USING (reply_id)
WHERE accepted_id IS NOT NULL AND accepted_id NOT IN (SELECT registry_id FROM submission_ledger)
QUALIFY w.pub_id = min(w.pub_id) OVER (PARTITION BY accepted_id)
