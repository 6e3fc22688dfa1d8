-- uses: chosen_new_works, chosen_metadata_updates, chosen_media_updates
SELECT 'new' AS flow, pub_id AS request_key, pub_id, filename, file_size FROM chosen_new_works
UNION ALL
SELECT 'metadata', registry_id, pub_id, filename, file_size FROM chosen_metadata_updates
UNION ALL
SELECT 'media', registry_id, pub_id, filename, file_size FROM chosen_media_updates
