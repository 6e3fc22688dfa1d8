-- uses: media_updates
SELECT DISTINCT ON (registry_id) *, if(media_id IS NULL, 'media_create', 'media_replace') AS stage
FROM media_updates
ORDER BY registry_id, pub_id, filename, file_size NULLS FIRST
