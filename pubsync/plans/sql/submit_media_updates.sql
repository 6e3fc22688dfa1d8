-- uses: chosen_media_updates, last_replies, media_outcomes
WITH answered AS (
    SELECT o.*, update_action = 'record' AS recorded, file_size,
        CASE WHEN filename NOT IN ('', 'None', 'Null') THEN filename END AS filename
    FROM chosen_media_updates u
    JOIN last_replies r ON r.stage = u.stage AND r.request_key = u.registry_id
    JOIN media_outcomes o ON o.reply_id = r.reply_id
    WHERE file_url IN (SELECT file_url FROM file_download WHERE http_status = 200)
)
SELECT l.* REPLACE (
    if(recorded, filename, l.sent_filename) AS sent_filename,
    if(recorded, file_size, l.sent_size) AS sent_size,
    if(recorded, a.media_response_code, l.media_response_code) AS media_response_code,
    if(recorded, a.media_id, l.media_id) AS media_id,
    if(recorded, a.media_file_id, l.media_file_id) AS media_file_id,
    if(update_action = 'tombstone', true, l.media_id_deleted) AS media_id_deleted)
FROM submission_ledger l LEFT JOIN answered a ON a.registry_id = l.registry_id
