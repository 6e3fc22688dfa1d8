-- uses: chosen_new_works, added_works, chosen_metadata_updates, chosen_media_updates, last_replies
WITH items (run_stage, request_key, pub_id, stage, logged_id, attempted) AS (
    SELECT 'new_metadata', pub_id, pub_id, 'metadata_create', pub_id, true FROM chosen_new_works
    UNION ALL
    SELECT 'new_media', pub_id, pub_id, 'media_create', registry_id, coalesce(served, false)
    FROM chosen_new_works LEFT JOIN added_works USING (pub_id)
    UNION ALL
    SELECT 'metadata_update', registry_id, pub_id, 'metadata_replace', registry_id, true
    FROM chosen_metadata_updates
    UNION ALL
    SELECT 'media_update', registry_id, pub_id, stage, registry_id,
        file_url IN (SELECT file_url FROM file_download WHERE http_status = 200)
    FROM chosen_media_updates
)
SELECT run_stage, i.request_key, i.pub_id,
    CASE
        WHEN NOT attempted THEN 'not_attempted'
        WHEN ok AND document IS NOT NULL THEN 'success'
        ELSE 'failure'
    END AS outcome,
    reply_id, http_status, CASE outcome WHEN 'failure' THEN body END AS failure_body
FROM items i
LEFT JOIN last_replies r ON r.stage = i.stage AND r.request_key = if(attempted, logged_id, NULL)
