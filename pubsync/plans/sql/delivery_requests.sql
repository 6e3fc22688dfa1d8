-- uses: chosen_new_works, chosen_metadata_updates, chosen_media_updates
SELECT stage, registry_id AS request_key, pub_id,
    if(media_id IS NULL, 'POST', 'PUT') AS http_method,
    concat_ws('/', '/media', registry_id, media_id) AS url_path,
    file_url, split_part(file_url, '/', -1) AS upload_name, title
FROM chosen_media_updates
UNION ALL
SELECT 'metadata_create', pub_id, pub_id, 'POST', '/records/submit', NULL, NULL, NULL
FROM chosen_new_works
UNION ALL
SELECT 'metadata_replace', registry_id, pub_id, 'PUT', '/records/' || registry_id || '/submit',
    NULL, NULL, NULL
FROM chosen_metadata_updates
