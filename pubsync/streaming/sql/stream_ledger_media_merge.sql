-- uses: media_outcomes
SELECT l.registry_id,
    if(reply_id IS NULL, l.media_response_code, o.media_response_code) AS media_response_code,
    if(reply_id IS NULL, l.media_id, o.media_id) AS media_id,
    if(reply_id IS NULL, l.media_file_id, o.media_file_id) AS media_file_id,
    if(l.registry_id IN (SELECT registry_id FROM media_outcomes WHERE update_action = 'tombstone'),
        true, media_id_deleted) AS media_id_deleted,
    reply_id AS applied_reply_id
FROM submission_ledger l
LEFT JOIN (
    SELECT DISTINCT ON (registry_id) * FROM media_outcomes WHERE update_action = 'record'
    ORDER BY registry_id, reply_id DESC
) o USING (registry_id)
