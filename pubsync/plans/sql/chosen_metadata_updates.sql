-- uses: metadata_updates
SELECT DISTINCT ON (registry_id) * FROM metadata_updates
ORDER BY registry_id, pub_id, filename, file_size NULLS FIRST
