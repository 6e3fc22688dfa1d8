-- uses: chosen_new_works, chosen_metadata_updates
SELECT 'NEW' AS submission_type, pub_id AS request_key, * FROM chosen_new_works
UNION ALL BY NAME
SELECT 'UPDATE-METADATA' AS submission_type, registry_id AS request_key, *
FROM chosen_metadata_updates
