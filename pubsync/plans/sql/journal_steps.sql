-- uses: chosen_new_works, chosen_metadata_updates, chosen_media_updates, last_replies, metadata_outcomes, media_outcomes
WITH served AS (SELECT file_url FROM file_download WHERE http_status = 200),
creates AS (
    SELECT w.pub_id, w.file_url, r.reply_id, o.accepted_id
    FROM chosen_new_works w
    LEFT JOIN last_replies r ON r.stage = 'metadata_create' AND r.request_key = w.pub_id
    LEFT JOIN metadata_outcomes o ON o.reply_id = r.reply_id
),
replaces AS (
    SELECT u.registry_id, r.reply_id, o.success
    FROM chosen_metadata_updates u
    LEFT JOIN last_replies r ON r.stage = 'metadata_replace' AND r.request_key = u.registry_id
    LEFT JOIN metadata_outcomes o ON o.reply_id = r.reply_id
),
files (flow, request_key, step_no, stage, registry_id, is_served) AS (
    SELECT 'new', pub_id, 3, 'media_create', accepted_id, file_url IN (FROM served)
    FROM creates WHERE accepted_id IS NOT NULL
    UNION ALL
    SELECT 'media', registry_id, 1, stage, registry_id, file_url IN (FROM served)
    FROM chosen_media_updates
),
uploads AS (
    SELECT f.*, r.reply_id, r.http_status, o.update_action
    FROM files f
    LEFT JOIN last_replies r
        ON r.stage = f.stage AND r.request_key = if(is_served, f.registry_id, NULL)
    LEFT JOIN media_outcomes o ON o.reply_id = r.reply_id
)
SELECT 'new' AS flow, pub_id AS request_key, 1 AS step_no, 'metadata_create' AS action,
    accepted_id AS registry_id, reply_id
FROM creates
UNION ALL
SELECT 'new', pub_id, 2, 'insert', accepted_id, NULL FROM creates WHERE accepted_id IS NOT NULL
UNION ALL
SELECT 'metadata', registry_id, 1, 'metadata_replace', registry_id, reply_id FROM replaces
UNION ALL
SELECT 'metadata', registry_id, 2, 'set_metadata', registry_id, NULL FROM replaces WHERE success
UNION ALL
SELECT flow, request_key, step_no, if(is_served, stage, 'no_file'), registry_id, reply_id
FROM uploads
UNION ALL
SELECT flow, request_key, step_no + 1,
    if(flow = 'media' AND update_action = 'tombstone', 'tombstone', 'set_media'), registry_id, NULL
FROM uploads
WHERE if(flow = 'new', http_status IS NOT NULL, update_action != 'skip')
