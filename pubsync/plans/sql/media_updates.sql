-- uses: deposited_files, ledger_matches
SELECT DISTINCT registry_id, substr(l.ark, 12) AS sent_repo_id, media_id, media_file_id,
    sent_filename, sent_size, d.pub_id, title, record_id, d.repo_id, filename, file_extension,
    file_size, file_url
FROM deposited_files d
JOIN ledger_matches m ON m.pub_id = d.pub_id
JOIN submission_ledger l USING (registry_id)
WHERE updatable AND media_id_deleted IS NOT TRUE AND (
    media_response_code IS NULL OR media_response_code > 300 OR sent_size != file_size
    OR lower(rtrim(sent_filename, ' ')) != lower(rtrim(filename, ' ')))
