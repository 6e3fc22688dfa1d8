-- uses: media_updates
SELECT DISTINCT registry_id, u.pub_id, filename, file_size,
    if(u.media_id IS NULL, 'media_create', 'media_replace') AS stage,
    CASE
        WHEN media_response_code IS NULL THEN 'no_code'
        WHEN media_response_code > 300 THEN 'failed'
        WHEN lower(rtrim(u.sent_filename, ' ')) != lower(rtrim(filename, ' ')) THEN 'renamed'
        ELSE 'resized'
    END AS reason
FROM media_updates u JOIN submission_ledger USING (registry_id)
