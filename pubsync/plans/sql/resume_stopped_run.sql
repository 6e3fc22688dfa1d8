-- uses: chosen_new_works, distinct_replies, metadata_outcomes, media_outcomes
WITH timed AS (
    SELECT reply_id, received_at < TIMESTAMP '2025-09-22 02:00:00' AS stored FROM distinct_replies
), creates AS (
    SELECT DISTINCT ON (pub_id) * FROM metadata_outcomes JOIN timed USING (reply_id)
    WHERE stage = 'metadata_create' AND (NOT stored OR accepted_id IS NOT NULL)
    ORDER BY pub_id, stored DESC, reply_id DESC
), uploads AS (
    SELECT DISTINCT ON (registry_id) * FROM media_outcomes JOIN timed USING (reply_id)
    WHERE stage = 'media_create' AND (NOT stored OR success)
    ORDER BY registry_id, stored DESC, reply_id DESC
)
SELECT pub_id, if(c.stored, 'reused', 'sent') AS metadata_action, accepted_id AS registry_id,
    CASE
        WHEN accepted_id IS NULL THEN NULL
        WHEN u.stored THEN 'reused'
        WHEN d.http_status = 200 THEN 'sent'
        ELSE 'no_file'
    END AS media_action,
    CASE WHEN media_action != 'no_file' THEN u.media_id END AS media_id
FROM chosen_new_works
LEFT JOIN file_download d USING (file_url)
LEFT JOIN creates c USING (pub_id)
LEFT JOIN uploads u ON u.registry_id = accepted_id
